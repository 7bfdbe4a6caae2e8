"""A fitted pipeline of cleaning, scaling, PCA and k-means that can be saved and applied to new rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, Row

from covey.operators.blocks import create_local_dataframe, make_vector_udf
from covey.operators.kmeans import Centres, fit_kmeans
from covey.operators.pca import PrincipalComponents
from covey.operators.scaling import Scaler
from covey.plans.datasets import DATASETS, Dataset
from covey.runtime import materialize
from covey.sources.output import Output

_SCHEMA = """
    dataset string,
    scaler struct<names: array<string>, means: array<double>, lows: array<double>, highs: array<double>>,
    components struct<
        n_rows: bigint, mean: array<double>, axes: array<array<double>>, variances: array<double>, ratios: array<double>
    >,
    centres struct<positions: array<array<double>>, sizes: array<bigint>, inertia: double>
"""


@dataclass(frozen=True)
class Model:
    """Fitted parameters for a dataset. Model size depends on the feature count, not the row count."""

    dataset: Dataset
    scaler: Scaler
    components: PrincipalComponents
    centres: Centres | None = None

    @classmethod
    def fit(
        cls, dataset: Dataset, raw: DataFrame, n_components: int | None = None
    ) -> Model:
        """Fit the scaler and the top ``n_components`` principal components (all by default) in a single scan."""
        summary = dataset.summarize(raw)
        scaler = Scaler.from_statistics(
            dataset.features, summary.means, summary.lows, summary.highs
        )
        model = cls(dataset, scaler, PrincipalComponents.from_moments(summary.scaled()))
        return model if n_components is None else model.reduced_to(n_components)

    @property
    def dim(self) -> int:
        """The number of principal components."""
        return len(self.components.axes)

    def reduced_to(self, n_components: int) -> Model:
        """Return a model with only the top ``n_components`` principal components."""
        return Model(self.dataset, self.scaler, self.components.top(n_components))

    def with_centres(self, points: DataFrame, k: int, seed: int = 0) -> Model:
        """Return a copy with ``k`` centres fitted on the projected ``points``, numbered by ascending first PCA score."""
        return replace(
            self, centres=fit_kmeans(points, self.dim, [k], seed=seed)[k].ascending()
        )

    def scores(self, features: Column | str = "features") -> Column:
        """Impute, scale and project raw feature vectors in a single UDF over Arrow batches."""
        scaler, components = self.scaler, self.components
        project_udf = make_vector_udf(
            lambda batch: components.score_vectors(scaler.scale_vectors(batch)),
            "array<double>",
        )
        return project_udf(features)

    def project(self, raw: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
        """Project the valid rows of a batch or streaming DataFrame onto the principal components."""
        return self.dataset.unscaled_points(raw, keep_cols).withColumn(
            "features", self.scores()
        )

    def label(self, raw: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
        """Project the rows and add the ``cluster_no`` and ``squared_distance`` of the nearest centre."""
        if self.centres is None:
            raise ValueError("This model has no centres; fit them with with_centres.")
        return self.centres.transform(self.project(raw, keep_cols))

    def save(self, output: Output) -> None:
        """Write the model to the single-row ``model`` table."""
        stages = {
            "scaler": self.scaler,
            "components": self.components,
            "centres": self.centres,
        }
        columns = {
            name: [stage and _serialize_fields(stage)] for name, stage in stages.items()
        }
        output.replace(
            "model",
            create_local_dataframe(
                output.spark, {"dataset": self.dataset.name, **columns}, _SCHEMA
            ),
        )

    @classmethod
    def load(cls, output: Output) -> Model:
        """Load the most recently saved model from ``output``."""
        row = output.read("model").first()
        centres = row.centres and Centres(**_deserialize_fields(row.centres))
        return cls(
            DATASETS[row.dataset],
            Scaler(*row.scaler),
            PrincipalComponents(**_deserialize_fields(row.components)),
            centres,
        )


def reduce_dataset(
    dataset: Dataset, raw: DataFrame, n_components: int, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Clean, scale and project a dataset, and checkpoint the points for reuse in later passes."""
    parsed_df = materialize(dataset.narrowed(raw, keep_cols))
    return materialize(
        Model.fit(dataset, parsed_df, n_components).project(parsed_df, keep_cols)
    )


def _serialize_fields(stage: Scaler | PrincipalComponents | Centres) -> dict:
    return {
        name: value.tolist() if isinstance(value, np.ndarray) else value
        for name, value in asdict(stage).items()
    }


def _deserialize_fields(row: Row) -> dict:
    return {
        name: np.array(value) if isinstance(value, list) else value
        for name, value in row.asDict().items()
    }
