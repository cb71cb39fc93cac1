"""Encode vertex ids of any type as 64-bit integers for array-based tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from hopgraph.plans.materialize import materialize
from hopgraph.plans.numbering import number_rows
from hopgraph.plans.skew import skew_join


class IntegerIdEncoder:
    """Map distinct ``ids`` to integers. Integral ids are just cast, without scanning ``ids``."""

    def __init__(self, ids: DataFrame) -> None:
        self._type = ids.schema["id"].dataType
        self._numbers = None
        if not isinstance(self._type, IntegralType):
            self._numbers = materialize(number_rows(ids.orderBy("id"), "number"))

    def encode(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace the non-null ids in ``columns`` with their integer codes."""
        if self._numbers is None:
            return df.withColumns(
                {name: F.col(name).cast("bigint") for name in columns}
            )
        return materialize(self._swap(df.distinct(), columns, "id", "number")).df

    def decode(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace the integer codes in ``columns`` with the original ids."""
        if self._numbers is None:
            return df.withColumns(
                {name: F.col(name).cast(self._type) for name in columns}
            )
        return self._swap(df, columns, "number", "id")

    def _swap(
        self, df: DataFrame, columns: tuple[str, ...], key: str, value: str
    ) -> DataFrame:
        mapped = df
        for name in columns:
            lookup = self._numbers.select(f"{key} AS {name}", f"{value} AS swapped")
            joined = skew_join(mapped, lookup, [name], keys_like=df)
            mapped = joined.drop(name).withColumnRenamed("swapped", name)
        return mapped.select(*df.columns)
