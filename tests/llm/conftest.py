from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Names that the operators use for their output or intermediate columns.
CONFLICTING_COLUMNS = (
    "start end count size score salt shard fingerprint kept epoch seed pattern sources part "
    "component_id _block _range"
).split()


@pytest.fixture(scope="session")
def cluttered(frame) -> Callable[[list, str], DataFrame]:
    """Return a factory like `frame` that repartitions and adds columns with conflicting names."""

    def build_df(rows: list, schema: str) -> DataFrame:
        df = frame(rows, schema).repartition(3)
        return df.withColumns(
            {name: F.lit("x") for name in CONFLICTING_COLUMNS if name not in df.columns}
        )

    return build_df


@pytest.fixture(scope="session")
def corpus(cluttered) -> Callable[[list], DataFrame]:
    """Return a factory that builds a documents DataFrame from (doc_id, text) pairs."""
    return lambda rows: cluttered(list(rows), "doc_id bigint, text string")
