"""Imputation, scaling and one-hot encoding as a single `pyspark.ml` stage that can be fitted, saved and reused."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from dataclasses import asdict

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasOutputCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from plumbline.errors import ArtifactError, SettingsError
from plumbline.functions.names import column
from plumbline.operators.encoding import (
    Encoding,
    Scale,
    learn_filled_encoding,
    standardize,
    with_indicator_vector,
)
from plumbline.operators.imputation import FillValues, impute_missing
from plumbline.operators.inputs import (
    LABEL,
    all_inputs,
    is_numeric_entry,
    categorical_input_columns,
    numeric_input_columns,
)
from plumbline.operators.levels import LevelTable, value_columns
from plumbline.runtime import checkpoint
from plumbline.settings import Features
from plumbline.sources import files

_RECORD = "preprocessing.json"
_CATALOGUE = "encoded_features"


class Preprocessor(
    Estimator, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits exact medians and modes for imputation, scaling parameters on the imputed values, and categorical levels.

    Numeric columns may be typed or strings. Without `standardize` they are only imputed, which is enough for trees.
    """

    numericCols = Param(
        Params._dummy(),
        "numericCols",
        "the numeric features",
        TypeConverters.toListString,
    )
    categoricalCols = Param(
        Params._dummy(),
        "categoricalCols",
        "the categories",
        TypeConverters.toListString,
    )
    standardize = Param(
        Params._dummy(),
        "standardize",
        "whether numbers become z-scores",
        TypeConverters.toBoolean,
    )

    def __init__(
        self,
        numericCols: Sequence[str] = (),
        categoricalCols: Sequence[str] = (),
        standardize: bool = True,
        outputCol: str = "features",
    ) -> None:
        super().__init__()
        self._set(numericCols=numericCols, categoricalCols=categoricalCols)
        self._set(standardize=standardize, outputCol=outputCol)

    def _fit(self, dataset: DataFrame) -> PreprocessorModel:
        features = Features(
            LABEL,
            *(
                tuple(self.getOrDefault(name))
                for name in ("numericCols", "categoricalCols")
            ),
        )
        _, catalogue, fill_values = learn_filled_encoding(
            all_inputs(dataset, features), features
        )
        if not self.getOrDefault("standardize"):
            catalogue = catalogue.withColumns({"centre": lit(0.0), "divisor": lit(1.0)})
        return PreprocessorModel(
            Encoding(features, checkpoint(catalogue), fill_values)
        )._set(outputCol=self.getOutputCol())


class PreprocessorModel(Model, HasOutputCol, MLReadable, MLWritable):
    """Preprocesses any row without the training data or the target. Levels are never collected to the driver.

    `transform` replaces each numeric feature with its imputed and scaled value. It adds `<category>_index`, the
    `feature_index` of the active one-hot indicator, or null for an unseen level; `missing_cells`, the row's missing
    value count; and the feature vector. A column with no training values is null and excluded from the vector.
    """

    def __init__(self, encoding: Encoding) -> None:
        super().__init__()
        self.encoding, (features, catalogue, _) = encoding, encoding
        numeric_entries = catalogue.filter(is_numeric_entry(features)).collect()
        self._scales = {
            row.position: Scale(row.centre, row.divisor) for row in numeric_entries
        }
        indicators = catalogue.filter(~is_numeric_entry(features))
        position = col("position") - len(features.numeric)
        ordinal = col("feature_index") - len(numeric_entries) + 1
        self._indicators = LevelTable.of_rows(
            indicators.withColumns({"position": position, "value": ordinal}), features
        )

    @property
    def encoded_count(self) -> int:
        """The size of the feature vector."""
        return len(self._scales) + sum(self._indicators.counts)

    def encoded_names(self) -> DataFrame:
        """Return the `feature` name for each `feature_index` of the vector."""
        return self.encoding.catalogue.select("feature_index", "feature")

    def entries(self, dataset: DataFrame, key: str) -> DataFrame:
        """Return the vectors in long format (`key`, `feature`, `feature_index`, `feature_value`), omitting zero indicators."""
        entries = self.encoding.apply(all_inputs(dataset, self.encoding.features), key)
        return entries.drop("value").withColumnRenamed("scaled_value", "feature_value")

    def write(self) -> MLWriter:
        """Return the writer used by `save`, which fails if the path already exists."""
        return _PreprocessorModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        """Return the reader used by `load`, which fails if the saved stage is missing, unreadable or incomplete."""
        return _PreprocessorModelReader()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features, _, fill_values = self.encoding
        numeric_columns = numeric_input_columns(features)
        categorical_columns = categorical_input_columns(features)
        missing_flags = [
            *(f"int({name} IS NULL)" for name in numeric_columns),
            *(f"int({name} = '')" for name in categorical_columns),
        ]
        with_missing_count = all_inputs(dataset, features).withColumn(
            "_gaps", F.expr(" + ".join(missing_flags))
        )
        imputed = impute_missing(with_missing_count, features, [fill_values])
        scaled = standardize(
            imputed,
            features,
            [
                self._scales.get(position, Scale(None, 1.0))
                for position in range(len(numeric_columns))
            ],
        )
        fitted_columns = [
            numeric_columns[position] for position in sorted(self._scales)
        ]
        encoded = with_indicator_vector(
            scaled, features, self._indicators, fitted_columns, "_encoded"
        )

        output_exprs = {
            source: col(name) for source, name in zip(features.numeric, numeric_columns)
        }
        for source, name in zip(features.categorical, value_columns(features)):
            output_exprs[f"{source}_index"] = (
                col(name) + len(fitted_columns) - 1
            ).cast("int")
        output_exprs |= {
            "missing_cells": col("_gaps"),
            self.getOutputCol(): col("_encoded"),
        }
        columns = {name: column(name) for name in dataset.columns} | output_exprs
        return encoded.select(*(expr.alias(name) for name, expr in columns.items()))


class _PreprocessorModelWriter(MLWriter):
    def __init__(self, model: PreprocessorModel) -> None:
        super().__init__()
        self._model = model

    def saveImpl(self, path: str) -> None:
        """Save the model, writing the JSON manifest last so that a partial save cannot be loaded."""
        spark, (features, catalogue, fill_values) = (
            self.sparkSession,
            self._model.encoding,
        )
        if files.exists(spark, path):
            raise ArtifactError(
                f"{path} exists already; name a new path for the preprocessing."
            )
        DefaultParamsWriter.saveMetadata(self._model, path, spark)
        catalogue.write.parquet(posixpath.join(path, _CATALOGUE))
        manifest = {
            "features": asdict(features),
            "fills": fill_values._asdict(),
            "encoded_count": self._model.encoded_count,
        }
        files.write_json(spark, posixpath.join(path, _RECORD), manifest)


class _PreprocessorModelReader(MLReader):
    def load(self, path: str) -> PreprocessorModel:
        spark = self.sparkSession
        manifest = files.read_json(
            spark, posixpath.join(path, _RECORD), "saved preprocessing"
        )
        try:
            features = Features(**manifest["features"])
            fill_values = FillValues(**manifest["fills"])
            encoded_count = manifest["encoded_count"]
            model = PreprocessorModel(
                Encoding(
                    features,
                    spark.read.parquet(posixpath.join(path, _CATALOGUE)),
                    fill_values,
                )
            )
            metadata = DefaultParamsReader.loadMetadata(path, spark)
            DefaultParamsReader.getAndSetParams(
                model._resetUid(metadata["uid"]), metadata
            )
        except (
            KeyError,
            TypeError,
            ValueError,
            SettingsError,
            PySparkException,
            Py4JJavaError,
        ) as error:
            raise ArtifactError(
                f"The saved preprocessing at {path} is unreadable."
            ) from error
        actual_counts = (
            len(fill_values.medians),
            len(fill_values.modes),
            model.encoded_count,
        )
        if actual_counts != (
            len(features.numeric),
            len(features.categorical),
            encoded_count,
        ):
            raise ArtifactError(f"The saved preprocessing at {path} is incomplete.")
        return model
