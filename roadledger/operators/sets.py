"""Unions by column name."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, lit

from roadledger.operators.columns import conform_to_schema


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tiers(**tiers: DataFrame) -> DataFrame:
    """Union the tiers, labelling each row in a `tier` column. A limit on one tier does not affect the others."""
    return union_all(*(df.withColumn("tier", lit(name)) for name, df in tiers.items()))


def merge_catalog(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Union and deduplicate entries, treating nulls as equal. `is_new` flags those missing from `existing`."""
    combined = union_all(
        existing.withColumn("is_new", lit(False)),
        conform_to_schema(batch, existing.schema).withColumn("is_new", lit(True)),
    )
    return combined.groupBy(*existing.columns).agg(bool_and("is_new").alias("is_new"))
