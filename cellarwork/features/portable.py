"""Export the fitted feature space as three standard MLlib pipelines usable without this package.

Each loads with ``PipelineModel.load`` and contains only built-in Spark stages. ``text`` adds
``tfidf``, ``category`` adds ``<column>_index`` and ``<column>_hot``, and ``projection`` turns
``tfidf`` into ``tfidf_pca``.
"""

from functools import partial

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import (
    OneHotEncoder,
    PCAModel,
    RegexTokenizer,
    SQLTransformer,
    VectorAssembler,
)
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cellarwork.execution import run_concurrently
from cellarwork.features.categories import CategoryIndex
from cellarwork.features.projection import Projection, StagedComponents
from cellarwork.features.space import FeatureSpace
from cellarwork.features.vocabulary import Vocabulary
from cellarwork.functions.vectors import array_constant

MODEL_NAMES = ("text", "category", "projection")
PCA_UID = "pca"


def export_models(spark: SparkSession, feature_space: FeatureSpace, path: str) -> None:
    """Save each model in ``MODEL_NAMES`` under ``path`` in overwrite mode, without refitting."""
    stages_per_model = (
        _build_text_stages(feature_space.vocabulary),
        _build_category_stages(spark, feature_space.categories),
        [_build_projection_stage(feature_space.projection)],
    )
    save_steps = [
        partial(PipelineModel(stages).write().overwrite().save, f"{path}/{name}")
        for name, stages in zip(MODEL_NAMES, stages_per_model)
    ]
    run_concurrently(spark, *save_steps)
    if isinstance(feature_space.projection.loadings, StagedComponents):
        _write_staged_components(feature_space.projection, f"{path}/projection")


def load_models(spark: SparkSession, path: str) -> PipelineModel:
    """Load the three exported models and chain them into a single ``PipelineModel``."""
    load_steps = [partial(PipelineModel.load, f"{path}/{name}") for name in MODEL_NAMES]
    return PipelineModel(list(run_concurrently(spark, *load_steps)))


def _build_empty_vector_stage(output_col: str) -> Transformer:
    return VectorAssembler(inputCols=[], outputCol=output_col)


def _build_text_stages(vocabulary: Vocabulary) -> list[Transformer]:
    if not vocabulary.terms:
        return [_build_empty_vector_stage("tfidf")]
    text_expr = f"coalesce(`{vocabulary.settings.column}`, '')"
    normalized_expr = f"lower(regexp_replace({text_expr}, '[^A-Za-z]+', ' '))"
    return [
        SQLTransformer(
            statement=f"SELECT *, {normalized_expr} AS _letters FROM __THIS__"
        ),
        RegexTokenizer(inputCol="_letters", outputCol="_words", toLowercase=False),
        *vocabulary.transformers,
        SQLTransformer(
            statement="SELECT * EXCEPT (_letters, _words, tf) FROM __THIS__"
        ),
    ]


def _build_category_stages(
    spark: SparkSession, categories: CategoryIndex
) -> list[Transformer]:
    stages = []
    for name in (name for name in categories.columns if not categories.labels[name]):
        stages.append(
            SQLTransformer(statement=f"SELECT *, 0.0D AS `{name}_index` FROM __THIS__")
        )
        stages.append(_build_empty_vector_stage(f"{name}_hot"))
    for indexer in categories.indexers:
        name = indexer.getInputCol()
        # The encoder reads its width from the indexer's metadata, so an empty DataFrame is enough.
        empty_df = indexer.transform(spark.range(0).withColumn(name, F.lit("")))
        encoder = OneHotEncoder(inputCol=f"{name}_index", outputCol=f"{name}_hot")
        stages += [indexer, encoder.fit(empty_df)]
    return stages


def _build_projection_stage(projection: Projection) -> Transformer:
    """Build a ``PCAModel`` via its JVM constructor, since PySpark can only create one by fitting.

    Staged components are omitted here. ``_write_staged_components`` adds them to the saved model.
    """
    if not projection.components:
        return _build_empty_vector_stage("tfidf_pca")
    if isinstance(projection.loadings, StagedComponents):
        components = DenseMatrix(0, projection.components, [])
    else:
        components = DenseMatrix(*projection.axes.shape, projection.axes.ravel("F"))
    variance_ratios = DenseVector(_explained_variance_ratios(projection))
    java_model = JavaWrapper._new_java_obj(
        "org.apache.spark.ml.feature.PCAModel", PCA_UID, components, variance_ratios
    )
    java_model.set("k", projection.components)
    return PCAModel(java_model).setInputCol("tfidf").setOutputCol("tfidf_pca")


def _write_staged_components(projection: Projection, path: str) -> None:
    """Write the single data row of a saved ``PCAModel`` from an executor task."""
    variance_ratios = array_to_vector(
        array_constant(_explained_variance_ratios(projection), "double")
    )
    model_df = projection.loadings.as_table("pc").withColumn(
        "explainedVariance", variance_ratios
    )
    model_df.write.parquet(f"{path}/stages/0_{PCA_UID}/data", "overwrite")


def _explained_variance_ratios(projection: Projection) -> list[float]:
    return (projection.variances / (projection.total_variance or 1)).tolist()
