"""Readers for the clinical tables, item dictionaries, cohorts and word vectors."""

from cohortspark.sources.tables import ClinicalTables, read_table, read_cohort
from cohortspark.sources.dictionary import item_dictionary, lab_dictionary, vital_dictionary

__all__ = [
    "ClinicalTables",
    "read_table",
    "read_cohort",
    "item_dictionary",
    "lab_dictionary",
    "vital_dictionary",
]
