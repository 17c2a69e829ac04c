"""Schema conformance and table checks."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickermood.schemas import TableSpec


class MissingColumnsError(ValueError):
    """A required column is absent from the input."""


def conform_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Give ``df`` exactly the declared columns and types of ``spec``.

    Present columns are cast with ``try_cast`` (a bad value becomes null, never
    an error), absent optional columns become typed nulls, and an absent
    required column raises before any data is read.  Rows are never dropped.
    """
    missing = [c for c in spec.required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{spec.name}: required columns missing: {missing}")
    cols = []
    for field in spec.schema.fields:
        if field.name in df.columns:
            src = F.col(field.name)
            same = dict(df.dtypes)[field.name] == field.dataType.simpleString()
            cols.append((src if same else src.try_cast(field.dataType)).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def require_columns(df: DataFrame, columns, what: str) -> None:
    """Raise before planning when ``df`` lacks any of ``columns``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what}: source columns missing: {missing}")


def check_table(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per declared column: present, required, row count, null count, ok.

    All counts come from a single aggregation over the table; the report rows
    are built from that one-row result inside Spark.
    """
    present = [f.name for f in spec.schema.fields if f.name in df.columns]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(present)]
    counts = df.agg(*aggs)
    entries = []
    for field in spec.schema.fields:
        name = field.name
        is_present = name in present
        required = name in spec.required
        nulls = F.col(f"_null_{present.index(name)}") if is_present else F.lit(0).cast("long")
        ok = F.lit(is_present) & (F.col("_rows") > 0) & (F.lit(not required) | (nulls == 0))
        entries.append(F.struct(
            F.lit(name).alias("column_name"), F.lit(is_present).alias("present"),
            F.lit(required).alias("required"), F.col("_rows").alias("row_count"),
            nulls.alias("null_count"), ok.alias("ok")))
    return counts.select(F.inline(F.array(*entries)))


def assert_table_ok(report: DataFrame, allow_empty: bool = False) -> None:
    """Raise when any check of a ``check_table`` report fails (one small action).

    With ``allow_empty`` an empty table passes; columns must still be present.
    """
    failing = ~F.col("ok")
    if allow_empty:
        failing = ~F.col("present") | (F.col("required") & (F.col("null_count") > 0))
    bad = [r["column_name"] for r in report.where(failing).select("column_name").collect()]
    if bad:
        raise ValueError(f"table check failed for columns: {bad}")


def candle_gaps(candles: DataFrame) -> DataFrame:
    """Runs of days without any candle between a symbol's first and last, from rows of
    ``symbol`` and ``open_time_ms``.  Symbols are compared trimmed and in upper case."""
    day = F.floor(F.col("open_time_ms") / F.lit(86_400_000))
    days = candles.select(F.upper(F.trim("symbol")).alias("symbol"), day.alias("day")).where("day is not null").distinct()
    before = F.lag("day").over(Window.partitionBy("symbol").orderBy("day"))
    gaps = days.withColumn("before", before).where("day > before + 1")
    midnight = lambda d: F.timestamp_seconds(d * 86_400)
    return gaps.select("symbol", midnight(F.col("before") + 1).alias("first_day"), midnight(F.col("day") - 1).alias("last_day"),
                       (F.col("day") - F.col("before") - 1).alias("n_days"))


class WriteCheck:
    """Table checks computed while the table is written, in the same pass.

    ``wrap`` attaches row and null counters to the DataFrame being written
    (``DataFrame.observe``); ``verify`` reads them once the write finished and
    raises when a required column holds nulls, a declared column is missing,
    or (with ``non_empty``) no row was written.  Nothing is read back.
    """

    def __init__(self, spec: TableSpec, non_empty: bool = False):
        self.spec = spec
        self.non_empty = non_empty
        self._obs = None
        self._missing: list[str] = []

    def wrap(self, df: DataFrame) -> DataFrame:
        from pyspark.sql import Observation
        self._missing = [c for c in self.spec.columns if c not in df.columns]
        required = [c for c in self.spec.required if c in df.columns]
        import uuid
        self._obs = Observation(f"check_{self.spec.name}_{uuid.uuid4().hex[:8]}")
        return df.observe(self._obs, F.count(F.lit(1)).alias("_rows"),
                          *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in required])

    def verify(self) -> None:
        try:
            metrics = self._obs.get
        except Py4JJavaError as error:
            # A write without input runs no task.  Spark then has no metrics and says so in this way.
            if error.java_exception.getClass().getName() != "java.lang.AssertionError":
                raise
            metrics = {"_rows": 0}
        bad = list(self._missing)
        bad += [k[len("_null_"):] for k, v in metrics.items() if k.startswith("_null_") and v > 0]
        if self.non_empty and metrics.get("_rows", 0) == 0:
            bad.append("(no rows)")
        if bad:
            raise ValueError(f"table check failed for {self.spec.name}: {bad}")
