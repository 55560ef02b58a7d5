"""Count document tokens and update the counts incrementally as documents are edited."""

import os
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hazegraph.llm.corpus import slice_batches, text_bytes
from hazegraph.llm.token_tree import TokenCountedText, Tokenizer

EDITS_TYPE = "array<struct<start: bigint, length: bigint, replacement: string>>"

_DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
_TOKEN_COUNT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "tree": pa.binary(),
        "n_tokens_before": pa.int64(),
        "n_tokens": pa.int64(),
        "n_chars_indexed": pa.int64(),
        "n_chars_reencoded": pa.int64(),
    }
)


def count_tokens(
    docs_df: DataFrame,
    edits: Column | None = None,
    tree: Column | None = None,
    ranks_path: str | None = None,
) -> DataFrame:
    """Return each row's `doc_id`, edited `text`, `tree`, and token counts before and after edits.

    `edits` is a column of type `EDITS_TYPE`. Edits are applied sequentially, each to the result of
    the previous one, using zero-based character offsets. Store the result and pass its `tree`
    column with the next edits to re-encode only the text around them, as reported by
    `n_chars_reencoded`. If the tree is null or was built for a different text, the text is
    reindexed from scratch, as reported by `n_chars_indexed`.

    `ranks_path` points to a `.tiktoken` file on the driver, by default under `TOKENIZER_DIR`. A
    null text is treated as empty and has no tokens. Edits are clamped to the text, edits with a
    null start are skipped, and a null length or replacement is treated as zero or empty. Rows are
    processed independently, regardless of `doc_id`, with no shuffle.
    """
    path = Path(ranks_path or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_RANKS))
    rank_file = docs_df.sparkSession.sparkContext.broadcast(path.read_bytes())
    return docs_df.select(
        F.col("doc_id").cast("bigint"),
        text_bytes(),
        F.lit(edits).cast(EDITS_TYPE).alias("edits"),
        F.lit(tree).cast("binary").alias("tree"),
    ).mapInArrow(
        partial(_count_batches, rank_file=rank_file),
        from_arrow_schema(_TOKEN_COUNT_SCHEMA),
    )


def _count_batches(
    batches: Iterable[pa.RecordBatch], rank_file: Broadcast
) -> Iterator[pa.RecordBatch]:
    tokenizer = Tokenizer(rank_file.value)
    for batch in slice_batches(batches, 2**21):
        rows = [_count_document_tokens(tokenizer, **row) for row in batch.to_pylist()]
        yield pa.RecordBatch.from_pylist(rows, _TOKEN_COUNT_SCHEMA)


def _count_document_tokens(
    tokenizer: Tokenizer,
    doc_id: int | None,
    text: bytes,
    edits: list | None,
    tree: bytes | None,
) -> dict:
    document = TokenCountedText(text.decode(errors="replace"), tokenizer, tree)
    n_tokens_before = document.tokens
    n_chars_indexed = document.encoded_characters
    for edit in edits or ():
        if edit and edit["start"] is not None:
            document.replace(
                edit["start"], edit["length"] or 0, edit["replacement"] or ""
            )
    return {
        "doc_id": doc_id,
        "text": document.text,
        "tree": document.stored_tree(),
        "n_tokens_before": n_tokens_before,
        "n_tokens": document.tokens,
        "n_chars_indexed": n_chars_indexed,
        "n_chars_reencoded": document.encoded_characters - n_chars_indexed,
    }
