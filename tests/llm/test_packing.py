import math
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tablewash.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from tablewash.llm.queries import BYTE_TOKENIZER, packing_plan
from tablewash.llm.vocabulary import get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows


def validate_sequences(rows: list, capacity: int) -> dict[int, list]:
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.offset, row.length)):
        assert (
            row.offset
            == sum(previous.length for previous in sequences[row.sequence_id])
            <= capacity - row.length
        )
        sequences[row.sequence_id].append(row)
    return sequences


def make_chunks_df(spark, lengths: list):
    return spark.createDataFrame(
        [(length, "x", "y") for length in lengths],
        "length int, item string, offset string",
    )


def test_chunks_and_packs_edge_case_rows(spark):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for chunk_index, end in enumerate(
            range(len(token_ids) % 1024 or 1024, len(token_ids) + 1, 1024)
        ):
            start = max(0, end - 1024)
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    zlib.crc32(token_ids[start:end].tobytes()),
                )
            )

    rows = packing_plan(documents(spark, EDGE_CASE_ROWS)).collect()
    assert sort_rows(row[:5] for row in rows) == sort_rows(expected)
    assert (
        len(validate_sequences(rows, 1024))
        <= math.ceil(sum(row.length for row in rows) / 1024) + 1
    )


def test_merges_underfull_bins_across_small_groups(spark):
    lengths = random.Random(0).choices(range(1, 12), k=1500)
    rows = pack_chunks(
        make_chunks_df(spark, lengths), 200, nearly_full=0.95, group_size=8
    ).collect()
    assert sorted(row.length for row in rows) == sorted(lengths)
    # Without merging, the first round would leave one bin for each of its 188 groups.
    assert len(validate_sequences(rows, 200)) <= 1.25 * sum(lengths) / 200


def test_terminates_on_unmergeable_bins_and_leaves_invalid_lengths_unassigned(spark):
    rows = pack_chunks(
        make_chunks_df(spark, [6] * 60 + [10, 0, None, -1, 11]), 10, group_size=8
    ).collect()
    assert sort_rows(
        row.length for row in rows if row.sequence_id is None
    ) == sort_rows([None, -1, 11])
    assert (
        len(
            validate_sequences([row for row in rows if row.sequence_id is not None], 10)
        )
        == 61
    )


def test_sequences_concatenate_chunk_token_ids(spark):
    packed_df = pack_chunks(
        chunk_documents(
            documents(spark, EDGE_CASE_ROWS[:8]),
            get_tokenizer_path(BYTE_TOKENIZER),
            16,
            2,
        ),
        16,
    )
    expected = {
        sequence_id: b"".join(row.ids for row in rows)
        for sequence_id, rows in validate_sequences(packed_df.collect(), 16).items()
    }
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == expected


def test_empty_table_returns_no_sequences(spark):
    assert packing_plan(documents(spark, [])).collect() == []
