"""Check batched encoding of uncached words against the tokenizers library on full texts. All text is synthetic."""

from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from nestlake.llm import encoding
from tests.llm.support import EDGE_CASE_TEXTS, generate_prose


def assert_token_ids_match_library(tokenizer_json: str, texts: list[str]) -> None:
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    encoder = encoding.Encoder(tokenizer_json)
    for _ in ("new words", "cached words"):
        batches = encoder.encode(pa.array(texts), 7)
        actual = [
            part.tolist()
            for _, ids, lengths in batches
            for part in np.split(ids, np.cumsum(lengths)[:-1])
        ]
        assert actual == [[*encoded.ids, 7] for encoded in expected]


def test_batches_uncached_words_into_few_tokenizer_inputs(word_vocabulary, monkeypatch):
    tokenizer_spy = Mock(wraps=Tokenizer.from_file(word_vocabulary))
    monkeypatch.setattr(encoding, "Tokenizer", Mock(from_str=lambda _: tokenizer_spy))
    texts = [generate_prose(seed) for seed in range(60)]
    assert_token_ids_match_library(
        Path(word_vocabulary).read_text(encoding="utf-8"), texts
    )
    n_texts = sum(
        len(call.args[0]) for call in tokenizer_spy.encode_batch_fast.call_args_list
    )
    assert 0 < 20 * n_texts < len(set(" ".join(texts).split()))


def test_preserves_token_ids_of_words_containing_separators(word_vocabulary):
    edge_cases = [
        f"{sep} a{sep} {sep}b c{sep}d {sep * 3} !{sep} {sep}́" for sep in "\x01^~|"
    ] + EDGE_CASE_TEXTS[1:]
    texts = [
        f"{text} {generate_prose(seed, 400)} {seed}\x01"
        for seed, text in enumerate(edge_cases)
    ]
    assert_token_ids_match_library(
        Path(word_vocabulary).read_text(encoding="utf-8"), texts
    )


@pytest.mark.parametrize("more_words", [[], ["~"]])
def test_supports_vocabulary_without_unk_token(more_words):
    words = [*"abc12?!", *more_words]
    tokenizer = Tokenizer(
        models.WordLevel({word: token_id for token_id, word in enumerate(words)})
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    assert_token_ids_match_library(tokenizer.to_str(), ["", " a! b ", " ".join(words)])
