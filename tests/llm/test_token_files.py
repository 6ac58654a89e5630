import os
import tracemalloc
import zlib
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyspark.llm.kernels.batches import CHUNK_BYTES
from tallyspark.llm.kernels.files import new_file
from tallyspark.llm.kernels.token_format import (
    BLOCK_IDS,
    LANES,
    TokenWriter,
    read_documents,
)
from tallyspark.llm.queries import TOKENIZER_FILE
from tallyspark.llm.token_files import TokenFormat, read_token_files, write_token_files
from tests.compare import sort_rows
from tests.llm.made_up import documents, generate_text

ROWS = [
    *[(i * 37 % 101 - 20, generate_text(i, i)) for i in range(101)],
    *[(200, None), (201, ""), (202, " \n\x00😀"), (203, generate_text("long", 60_000))],
    *[(5, "same id"), (5, "same id"), (None, "no id"), (None, None)],
]


@pytest.fixture(scope="module")
def form():
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return TokenFormat(path, block_ids=100, file_text_bytes=100_000)


def test_round_trip_preserves_token_ids_in_doc_id_order(spark, tmp_path, form):
    manifest = write_token_files(documents(spark, ROWS), str(tmp_path), form).collect()
    rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()

    encode = Tokenizer.from_file(form.tokenizer_file).encode
    expected = [
        (n, [*encode(text or "", add_special_tokens=False).ids, 2]) for n, text in ROWS
    ]
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]
    assert sort_rows(actual) == sort_rows(expected)
    assert [n for n, _ in actual] == [
        *sorted(n for n, _ in ROWS if n is not None),
        None,
        None,
    ]
    *start_offsets, total_tokens = accumulate((row.n_tokens for row in rows), initial=0)
    assert [row.start for row in rows] == start_offsets
    assert len(manifest) > 2 and sum(file.n_tokens for file in manifest) == total_tokens
    assert all(
        (tmp_path / file.name).stat().st_size == file.n_bytes for file in manifest
    )


def test_empty_input_writes_empty_manifest_that_cannot_be_overwritten(
    spark, tmp_path, form
):
    assert write_token_files(documents(spark, []), str(tmp_path), form).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, ROWS[:1]), str(tmp_path), form)


def test_file_write_is_atomic_and_safe_to_retry(tmp_path):
    path = tmp_path / "part 0.tok"
    with pytest.raises(ConnectionError), new_file(f"file:{path}") as stream:
        stream.write(b"half")
        raise ConnectionError
    assert not path.exists()
    for _ in range(2):
        with new_file(f"file:{path}") as stream:
            stream.write(b"whole")
    assert path.read_bytes() == b"whole"


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_write_and_read_peak_memory_is_below_twice_the_token_batch_size(tmp_path):
    def write():
        with pa.OSFile(path, "wb") as stream:
            writer = TokenWriter(stream)
            writer.add(doc_ids, token_ids, np.full(LANES, BLOCK_IDS))
            writer.finish()

    def read():
        for batch in read_documents(pa.OSFile(path)):
            checksums.extend(map(zlib.crc32, batch["ids"].to_pylist()))

    path = str(tmp_path / "ids.tok")
    doc_ids = pa.array(range(LANES))
    checksums = []
    token_ids = np.random.default_rng(6).integers(
        0, 16, LANES * BLOCK_IDS, dtype=np.uint32
    )
    assert measure_peak_memory(write) < 1.5 * token_ids.nbytes
    assert measure_peak_memory(read) < 2 * token_ids.nbytes
    assert checksums == list(map(zlib.crc32, np.split(token_ids, LANES)))


def test_reader_limits_batch_size_and_yields_oversized_document_in_its_own_batch():
    lengths = np.array([*[1000] * 600, 400_000, *[1000] * 10])
    token_ids = np.random.default_rng(7).integers(
        0, 500, lengths.sum(), dtype=np.uint32
    )
    stream = pa.BufferOutputStream()
    writer = TokenWriter(stream, block_ids=700)
    writer.add(pa.array(range(len(lengths))), token_ids, lengths)
    writer.finish()

    file = pa.BufferReader(stream.getvalue())
    batches = [batch["ids"].to_pylist() for batch in read_documents(file)]
    assert all(
        len(batch) == 1 or sum(map(len, batch)) <= CHUNK_BYTES for batch in batches
    )
    assert list(chain(*batches)) == [
        doc.tobytes() for doc in np.split(token_ids, lengths.cumsum()[:-1])
    ]
