"""Persist trained models as plain Parquet tables in one folder, for auditing and reuse."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from remitscope.operators.detector import Detector
from remitscope.operators.features import (
    fit_scaler,
    standardised_features,
    with_features,
)
from remitscope.operators.forest import ForestParams, collect_leaves
from remitscope.sources.scratch import Snapshot, snapshot_from_stored
from remitscope.sources.versioned import TableSet

_PARAMETERS = (
    "trees int, sample_rows int, contamination double, seed bigint, threshold double"
)


class ModelStore:
    """Stores ``vocabulary`` and ``scaler`` tables, plus ``nodes`` and ``parameters`` for a detector.

    Models are saved and loaded atomically, so tables from different versions are never mixed.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._tables = TableSet(spark, folder)

    def table(self, name: str) -> DataFrame:
        """Read a stored model table by name."""
        return self._tables.read()[name]

    def save_encoding(self, vocabulary: Snapshot) -> None:
        """Save a vocabulary and a scaler fitted to the payments it was built from."""
        self._save(vocabulary=vocabulary.rows, scaler=fit_scaler(vocabulary))

    def encode(self, payments_df: DataFrame) -> DataFrame:
        """Add raw and standardised features and ``unseen_pair`` using the saved encoding."""
        tables = self._tables.read()
        scaler = tables["scaler"].first().asDict()
        return (
            with_features(payments_df, snapshot_from_stored(tables["vocabulary"]))
            .withColumns(
                {name: lit(value).cast("double") for name, value in scaler.items()}
            )
            .withColumn(
                "unseen_pair", expr("currency_pair IS NOT NULL AND pair_rows IS NULL")
            )
            .select("*", *standardised_features())
            .drop("pair_rows", *scaler)
        )

    def save_detector(self, detector: Detector) -> None:
        """Save a trained detector."""
        params = asdict(detector.params) | {"threshold": detector.threshold}
        columns = [
            lit(params[field.name]).cast(field.dataType).alias(field.name)
            for field in StructType.fromDDL(_PARAMETERS)
        ]
        self._save(
            vocabulary=detector.vocabulary.rows,
            scaler=fit_scaler(detector.vocabulary),
            nodes=detector.nodes,
            parameters=self._spark.range(1, numPartitions=1).select(columns),
        )

    def has_detector(self) -> bool:
        """Return whether the store contains a detector."""
        return "parameters" in self._tables.read()

    def load_detector(self) -> Detector:
        """Load the saved detector, ready to score payments."""
        tables = self._tables.read()
        params = tables["parameters"].first().asDict()
        threshold = params.pop("threshold")
        nodes_df = tables["nodes"]
        vocabulary = snapshot_from_stored(tables["vocabulary"])
        return Detector(
            ForestParams(**params),
            vocabulary,
            nodes_df,
            collect_leaves(nodes_df),
            threshold,
        )

    def _save(self, **tables: DataFrame) -> None:
        self._tables.publish(tables)
