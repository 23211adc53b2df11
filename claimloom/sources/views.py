"""Run ad hoc SQL over DataFrames registered as temporary views."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.functions.numbers import NUMBER_TYPE, to_number_sql


def register_views(**tables: DataFrame) -> None:
    """Register each DataFrame as a session-scoped temporary view named after its keyword."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_sql(spark: SparkSession, statement: str, /, **tables: DataFrame) -> DataFrame:
    """Register ``tables`` as views and run ``statement`` over them.

    A plain cast fails on malformed counts in the source data, so the statement can call ``lenient_number(text)``,
    which parses them the same way as the cleaning step.
    """
    register_views(**tables)
    signature = f"lenient_number(text string) RETURNS {NUMBER_TYPE}"
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {to_number_sql('text')}"
    )
    return spark.sql(statement)
