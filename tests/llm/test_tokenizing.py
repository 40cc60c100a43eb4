"""Test that per-word encoding produces the same token IDs as full-text encoding."""

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from signalbox.llm.tokenizing import make_encoder_factory, resolve_tokenizer_path
from tests.llm.support import reference_token_ids

FRAGMENTS = [*" \n\t\r\x1c\x85\xa0 　.,'!1aAéΣİ漢😀", "  ", "'s", " the", "́"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_mixed_whitespace_and_scripts_match_full_text_encoding(spark, name):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(3_000)]
    alphabet = [*map(chr, range(0x41, 0x560)), *" " * 300]
    texts += ["".join(rng.choices(alphabet, k=20)) for _ in range(3_000)]
    encoder = make_encoder_factory(spark, resolve_tokenizer_path(name), end_id=7)()
    assert encoder(pa.array(texts)[5:]).to_pylist() == reference_token_ids(
        name, texts[5:], end_id=7
    )


def test_rejects_tokenizer_incompatible_with_per_word_encoding(spark, tmp_path):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path("byte_bpe_50k.json")))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    with pytest.raises(ValueError, match="does not split"):
        make_encoder_factory(spark, tmp_path / "prefixed.json", end_id=0)
