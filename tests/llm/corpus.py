"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row place times content id copies size score fingerprint signatures spans start end run pool shard "
    "weight members ids decoded result value parts pieces _salt _range"
).split()


def table(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a cached, two-partition DataFrame from the given rows."""
    return spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 2), schema
    ).cache()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns(
        {
            name: lit(f"own {name}")
            for name in [*CONFLICTING_COLUMNS, "a.b"]
            if name not in df.columns
        }
    )


def generate_prose(seed: object, num_words: int) -> str:
    """Generate deterministic text that mixes synthetic words with English stop words."""
    rng = random.Random(str(seed))
    syllables = "ba re mi to lu ken dor sa vin pel ost ira nu fe gal".split()
    stop_words = "the a of and to is was in".split()
    return " ".join(
        (
            rng.choice(stop_words)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        )
        for _ in range(num_words)
    )


def brute_force_components(values: dict, is_linked) -> dict:
    """Map each id to the smallest id in its connected component by comparing ``values`` pairwise."""
    component_ids = {}
    for root in sorted(values):
        queue = [] if root in component_ids else [root]
        component_ids.setdefault(root, root)
        for node in queue:
            neighbors = [
                other
                for other in values
                if other not in component_ids and is_linked(values[node], values[other])
            ]
            component_ids |= dict.fromkeys(neighbors, root)
            queue += neighbors
    return component_ids


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the DataFrame's physical plan runs Python on the executors."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("EvalPython", "InPandas", "InArrow"))
