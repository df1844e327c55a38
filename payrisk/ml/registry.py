"""A file-based model registry with numbered versions."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Any

from pyspark.ml.classification import (
    GBTClassificationModel,
    LinearSVCModel,
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.ml.encoding import FeatureEncoder
from payrisk.ml.forest import MAX_FEATURES
from payrisk.ml.forest_scoring import read_trees
from payrisk.ml.kernel_svm import FourierMap, KernelSvm
from payrisk.ml.model import FraudModel
from payrisk.session import run_concurrently
from payrisk.sources import files

_CLASSIFIERS = {
    model_cls.__name__: model_cls
    for model_cls in (
        LogisticRegressionModel,
        RandomForestClassificationModel,
        GBTClassificationModel,
        LinearSVCModel,
    )
}


class NoSavedModel(FileNotFoundError):
    """Raised when the model directory contains no complete version."""


@dataclass(frozen=True)
class ModelRegistry:
    """Stores each version as a directory with the MLlib model, ``feature_layout``, ``label_codes`` and ``model.json``.

    The metadata file is written last as a commit marker, so a partially saved version is never loaded.
    """

    spark: SparkSession
    path: str
    _restored: dict[int, FraudModel] = field(
        default_factory=dict, repr=False, compare=False
    )

    def register(
        self,
        model: FraudModel,
        details: Mapping[str, Any] | None = None,
        tables: Mapping[str, DataFrame] | None = None,
        stage: str = "staging",
        check_on: DataFrame | None = None,
    ) -> int:
        """Save the model and its associated details and tables as a new version, and return the version number.

        If ``check_on`` is given, the version is committed only if the reloaded model gives those rows the same scores.
        """
        version = max(self._numbers(), default=0) + 1
        folder = self.folder(version)
        is_kernel = isinstance(model.classifier, KernelSvm)
        classifier = model.classifier.linear if is_kernel else model.classifier
        encoder_tables = {
            "feature_layout": model.encoder.layout(self.spark),
            "label_codes": model.encoder.codes,
        }
        artifacts = encoder_tables | dict(tables or {})
        write_tasks = [
            partial(df.write.parquet, f"{folder}/{name}")
            for name, df in artifacts.items()
            if df is not None
        ]
        save_classifier = partial(
            classifier.write().session(self.spark).save, f"{folder}/classifier"
        )
        run_concurrently(self.spark, [save_classifier, *write_tasks])
        metadata = {
            "version": version,
            "stage": stage,
            "classifier": type(classifier).__name__,
            "encoder": model.encoder.settings(),
            "feature_map": asdict(model.classifier.feature_map) if is_kernel else None,
            "slope": model.classifier.slope if is_kernel else None,
            "details": dict(details or {}),
        }
        if check_on is not None and _count_prediction_mismatches(
            model, self._restore(metadata), check_on
        ):
            raise RuntimeError(
                f"The model saved in {folder} scores differently once loaded"
            )
        files.create_json(self.spark, f"{folder}/model.json", metadata)
        return version

    def is_empty(self) -> bool:
        """Return True if no complete version has been saved."""
        return (
            files.find_first_match(self.spark, f"{self.path}/version-[0-9]*/model.json")
            is None
        )

    def describe(self, version: int | None = None) -> dict[str, Any]:
        """Return a version's metadata, defaulting to the latest complete version."""
        for candidate in (
            [version] if version else sorted(self._numbers(), reverse=True)
        ):
            if metadata := files.read_json(
                self.spark, f"{self.folder(candidate)}/model.json"
            ):
                return metadata
        raise NoSavedModel(
            f"No saved model in {self.folder(version) if version else self.path}; train one first"
        )

    def load(self, version: int | None = None) -> FraudModel:
        """Load a saved model and its feature encoder, defaulting to the latest version."""
        return self._restore(self.describe(version))

    def folder(self, version: int) -> str:
        """Return the directory path of a version."""
        return f"{self.path}/version-{version}"

    def _restore(self, metadata: dict[str, Any]) -> FraudModel:
        """Load the model from a version's directory. Versions are immutable, so the result is cached."""
        version = metadata["version"]
        if version not in self._restored:
            reader = _CLASSIFIERS[metadata["classifier"]].read().session(self.spark)
            classifier = reader.load(f"{self.folder(version)}/classifier")
            if metadata["feature_map"]:
                classifier = KernelSvm(
                    FourierMap(**metadata["feature_map"]), classifier, metadata["slope"]
                )
            codes_path = f"{self.folder(version)}/label_codes"
            codes_df = (
                self.spark.read.parquet(codes_path)
                if files.exists(self.spark, codes_path)
                else None
            )
            encoder = FeatureEncoder(**metadata["encoder"], codes=codes_df)
            trees = None
            if (
                isinstance(classifier, RandomForestClassificationModel)
                and encoder.width <= MAX_FEATURES
            ):
                trees = read_trees(self.spark, f"{self.folder(version)}/classifier")
            self._restored[version] = FraudModel(encoder, classifier, trees)
        return self._restored[version]

    def _numbers(self) -> list[int]:
        names = files.list_matching_names(self.spark, f"{self.path}/version-[0-9]*")
        return [int(name.removeprefix("version-")) for name in names]


def _count_prediction_mismatches(
    model: FraudModel, loaded_model: FraudModel, df: DataFrame
) -> int:
    expected_df = model.score(df).select(
        *df.columns, F.col(model.output).alias("expected")
    )
    # Count in an aggregate: in a filter, Spark would evaluate both models several times per row.
    is_mismatch = F.abs(F.col(model.output) - F.col("expected")) > 1e-9
    return loaded_model.score(expected_df).agg(F.count_if(is_mismatch)).first()[0]
