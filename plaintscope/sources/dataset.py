"""Readers for a directory of input tables, each stored as `<name>.parquet`."""

from functools import cached_property

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Row, SparkSession

from plaintscope import domain, schemas
from plaintscope.domain import ProductRule, ResponseCode
from plaintscope.operators import prepare
from plaintscope.sources import filesystem
from plaintscope.sources.tables import read_parquet


class Lookups:
    """Manually maintained lookup tables whose size does not grow with complaint volume.

    Tables missing from the directory fall back to the built-in defaults.
    """

    def __init__(self, spark: SparkSession, directory: str | None = None):
        self.spark = spark
        self.folder = directory
        if directory is not None:
            filesystem.require_exists(spark, directory, "input folder")

    @cached_property
    def product_rules(self) -> tuple[ProductRule, ...]:
        """Rules that select the in-scope products and map them to categories."""
        rows = self._lookup("product_rules", schemas.PRODUCT_RULES)
        if rows is None:
            return domain.PRODUCT_RULES
        return tuple(
            ProductRule(
                product, category, tuple(name for name in excluded if name is not None)
            )
            for product, category, excluded in rows
        )

    @property
    def categories(self) -> list[str]:
        """The categories defined by the product rules."""
        return domain.get_categories(self.product_rules)

    @cached_property
    def response_codes(self) -> tuple[ResponseCode, ...]:
        """The response codes that have a clear outcome."""
        rows = self._lookup("response_codes", schemas.RESPONSE_CODES)
        return (
            domain.RESPONSE_CODES
            if rows is None
            else tuple(ResponseCode(*row) for row in rows)
        )

    @cached_property
    def bureaus(self) -> dict[str, str]:
        """Mapping from each credit bureau's legal name to its short name."""
        rows = self._lookup("bureaus", schemas.BUREAUS)
        return dict(domain.BUREAUS if rows is None else rows)

    @cached_property
    def stop_words(self) -> tuple[str, ...]:
        """Stop words excluded from text features. Defaults to Spark's English list."""
        rows = self._lookup("stop_words", schemas.STOP_WORDS)
        return tuple(
            StopWordsRemover.loadDefaultStopWords("english")
            if rows is None
            else (row.word for row in rows)
        )

    def _path(self, name: str) -> str:
        return filesystem.join(self.folder, f"{name}.parquet")

    def _lookup(self, name: str, schema: str) -> list[Row] | None:
        if self.folder is None or not filesystem.exists(self.spark, self._path(name)):
            return None
        return self._rules(name, schema)

    def _rules(self, name: str, schema: str) -> list[Row]:
        return sorted(self._table(name, schema).collect(), key=lambda row: row[0])

    def _table(self, name: str, schema: str) -> DataFrame:
        return read_parquet(self.spark, self._path(name), schema)


class Dataset(Lookups):
    """Raw complaints with their incremental updates, prediction log and lookup tables.

    `subset`, `facts` and `narratives` are lazy views of the raw complaints, so an ad hoc query
    reads and parses only the columns it needs. The stages in `plaintscope.plans` materialize the same
    tables for reuse. Every requested table must exist, including lookup tables.
    """

    def __init__(self, spark: SparkSession, directory: str):
        super().__init__(spark, directory)

    @cached_property
    def complaints(self) -> DataFrame:
        """The parsed export for all products, with string columns, in `record_no` order."""
        return self._table("complaints", schemas.COMPLAINTS)

    @cached_property
    def updates(self) -> DataFrame:
        """Full-row complaint updates published after the export."""
        return self._table("complaint_updates", schemas.COMPLAINT_UPDATES)

    @cached_property
    def export_files(self) -> DataFrame:
        """An archive of unparsed CSV files, one per row."""
        return self._table("export_files", schemas.EXPORT_FILES)

    @cached_property
    def holdout_log(self) -> DataFrame:
        """Predictions from earlier classifiers on holdout texts."""
        return self._table("holdout_log", schemas.HOLDOUT_LOG)

    @cached_property
    def subset(self) -> DataFrame:
        """In-scope complaints with their category, before type casting."""
        return prepare.select_categories(self.complaints, self.product_rules)

    @cached_property
    def facts(self) -> DataFrame:
        """The typed fact table."""
        return prepare.typed_facts(self.subset)

    @cached_property
    def dated_facts(self) -> DataFrame:
        """The same rows as `facts`, with a query plan optimized for year or month filters."""
        return prepare.typed_facts(self.subset, filtered_by_date=True)

    @cached_property
    def narratives(self) -> DataFrame:
        """The original and cleaned narrative text."""
        return prepare.clean_narratives(self.subset)

    def _lookup(self, name: str, schema: str) -> list[Row]:
        return self._rules(name, schema)
