import io
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ridespan.llm import queries
from ridespan.llm.encoding import TextEncoder
from ridespan.llm.seekable import (
    CorruptTokenFileError,
    TokenFileReader,
    TokenFileWriter,
)
from tests.helpers import table


def pack_token_ids(tokenizer, text, end_id):
    token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*token_ids, end_id], "<u4").tobytes()


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    path = queries.get_tokenizer_path(request.param)
    encoder = TextEncoder(Path(path).read_text(encoding="utf-8"))
    assert encoder.by_word is request.param.startswith("word")
    return encoder, Tokenizer.from_file(path)


@pytest.fixture
def stored():
    stream = io.BytesIO()
    writer = TokenFileWriter(stream, id_bytes=4)
    for doc_id, token_ids in ((-4, [70_000, 1]), (0, [1]), (None, [5, 6, 1])):
        writer.add(doc_id, np.array(token_ids, "<u4").tobytes())
    writer.finish()
    return stream.getvalue()


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.text(st.sampled_from("aAsStTß'.,!? \ń") | st.characters(codec="latin-1"))
    | st.text()
)
def test_encoding_matches_reference_tokenizer(encoders, text):
    encoder, tokenizer = encoders
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    (token_ids,) = encoder.encode(pa.array([text.encode()]))
    assert np.frombuffer(token_ids, "<u2").tolist() == expected


def test_token_file_is_valid_zstandard_with_seek_table(stored):
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(stored, read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, "<u4", 6).tolist() == [70_000, 1, 1, 5, 6, 1]
    assert stored[-9:] == bytes.fromhex("04000000 80 b1ea928f")
    reader = TokenFileReader(io.BytesIO(stored))
    assert (reader.doc_ids, reader.n_tokens.tolist()) == ([-4, 0, None], [2, 1, 3])


def test_corruption_is_detected_and_isolated_to_affected_frame(stored):
    # Deliberately corrupt one token ID in the first document.
    corrupted = stored.replace(
        (70_000).to_bytes(4, "little"), (70_001).to_bytes(4, "little")
    )
    reader = TokenFileReader(io.BytesIO(corrupted))
    assert reader.read(2).tolist() == [5, 6, 1]
    with pytest.raises(CorruptTokenFileError, match="checksum"):
        reader.read(0)
    for truncated in (stored[:-1], stored[-20:], b""):
        with pytest.raises(CorruptTokenFileError):
            TokenFileReader(io.BytesIO(truncated))
