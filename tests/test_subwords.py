import os

import pytest
from tokenizers import Tokenizer

from cohortspark.operators import subwords


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_words_encoded_once_give_the_ids_of_whole_texts(spark, tokenizer):
    texts = {
        1: "Patient stable, no pain.", 2: "Zyxw 42 mg/dl!\r\n\tBP 120/80", 3: "", 5: "pain " * 50, 6: "  été  café   x y ",
        7: "<|endoftext|> it's WE'LL [*redacted*]", 8: " \n ", 9: "plumb" * 400,
    }
    rows = spark.createDataFrame([*texts.items(), (4, None)], "hadm_id long, all_notes string")
    found = {r.hadm_id: r for r in subwords.encode_subwords(rows, tokenizer, max_length=24).collect()}
    assert set(found) == set(texts)
    whole = Tokenizer.from_file(tokenizer)
    whole.encode_special_tokens = True
    whole.enable_truncation(max_length=24)
    for key, text in texts.items():
        want, r = whole.encode(text).ids, found[key]
        assert r.input_ids == want + [0] * (24 - len(want))
        assert r.n_tokens == len(want) and r.attention_mask == [1] * len(want) + [0] * (24 - len(want))
