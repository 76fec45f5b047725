import random
from collections import defaultdict
from itertools import pairwise, product

import numpy as np
import pytest
from tokenizers import Tokenizer

from chronomart.llm.packing import hilbert_keys, pack, assemble_sequences
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, tokenizer_path
from tests.support import rows

WORD_BPE = "word_bpe_49k.json"


def ids_of(row):
    return np.frombuffer(row.ids, "<u4").tolist()


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


@pytest.mark.parametrize("name", [WORD_BPE, "byte_bpe_50k.json"])
def test_chunks_fill_sequences_and_preserve_document_tokens(spark, settings, name):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, None, generate_text(0, 30_000), *["same text"] * 30]
        )
    )
    chunks = pack(
        documents(spark, texts.items(), "ids", "row", "start"),
        tokenizer_path(name),
        1,
        64,
    ).collect()

    tokens_by_doc, position = defaultdict(list), 0
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        assert (
            divmod(position, 64) == (chunk.sequence_id, chunk.offset)
            and chunk.offset + chunk.length <= 64
        )
        assert (
            chunk.start == len(tokens_by_doc[chunk.doc_id])
            and chunk.length == len(ids_of(chunk)) > 0
        )
        tokens_by_doc[chunk.doc_id] += ids_of(chunk)
        position += chunk.length
    encode = Tokenizer.from_file(tokenizer_path(name)).encode
    assert tokens_by_doc == {
        doc_id: [*encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in texts.items()
    }
    assert all(chunk.doc_tokens == len(tokens_by_doc[chunk.doc_id]) for chunk in chunks)


def test_same_topic_documents_are_packed_together(spark):
    rng = random.Random(0)
    topics = [generate_text(topic, 25).split() for topic in range(5)]
    docs_df = documents(
        spark, [(n, " ".join(rng.choices(topics[n % 5], k=400))) for n in range(200)]
    )
    first_chunks_df = pack(docs_df, tokenizer_path(WORD_BPE), 1).filter("start = 0")
    topic_order = [
        doc_id % 5
        for _, _, doc_id in rows(first_chunks_df, "sequence_id", "offset", "doc_id")
    ]
    assert sum(a == b for a, b in pairwise(topic_order)) > 160


@pytest.mark.parametrize(
    "count, last", [(11, [1, 1, 1, 9, 9, 9, 9, 9]), (12, [1, 1, 1, 1])]
)
def test_packs_duplicate_and_null_rows_and_pads_last_sequence(spark, count, last):
    chunks_df = pack(
        documents(spark, [(None, None), *[(7, "")] * (count - 1)]),
        tokenizer_path(WORD_BPE),
        1,
        8,
    )
    sequences = sorted(assemble_sequences(chunks_df, pad_id=9, length=8).collect())
    assert list(map(ids_of, sequences)) == [[1] * 8, last] and sequences[0].doc_ids == [
        None,
        *[7] * 7,
    ]


def test_empty_input_returns_no_rows(spark):
    assert pack(documents(spark, []), tokenizer_path(WORD_BPE), 1).collect() == []
