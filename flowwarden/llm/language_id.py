"""Language identification: pick the character model with the lowest cross-entropy and reject outliers."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwarden.llm.arrays import struct_array
from flowwarden.llm.frames import (
    broadcast_model,
    map_texts,
    text_or_empty,
    unpack_row,
    with_fields,
)
from flowwarden.llm.kneser_ney import (
    InMemoryNgramModels,
    DistributedNgramModels,
    count_ngrams,
    fit_kneser_ney,
)
from flowwarden.operators.joins import lookup_join
from flowwarden.runtime import materialize

UNDETERMINED = "und"
MAX_NGRAMS = 2_000_000
MIN_CALIBRATION_TEXTS = 10
_CALIBRATION_FOLDS = 10
# Text length at which sampling noise adds as much variance to the cross-entropy as the topic does.
_NOISY_SYMBOLS = 50
_PREDICTION_SCHEMA = (
    "language int, score double, cross_entropy double, lead double, noise double"
)


class LanguageIdentifier:
    """Language classifier with one character model and one mean cross-entropy (``usual``) per language.

    A text is rejected if its cross-entropy under the best model exceeds ``usual + margin`` bits per
    character. The margin is scaled up for short texts.
    """

    def __init__(
        self,
        languages: Sequence[str],
        models: InMemoryNgramModels | DistributedNgramModels,
    ):
        self.languages = list(languages)
        self.models = models
        self.usual = [0.0] * len(languages)
        self.margins = [math.inf] * len(languages)

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        false_rejection_rate: float = 0.001,
        max_grams: int = MAX_NGRAMS,
    ) -> "LanguageIdentifier":
        """Train on every row with a non-null ``lang`` and a letter in ``text``, including duplicate rows.

        The models are not pruned. They are broadcast if they hold at most ``max_grams`` n-grams in total.
        Otherwise they are joined to the texts' n-grams, which is more expensive but gives the same results.

        Rejection is calibrated on a 10% holdout set, using models trained on the other 90%. Each margin
        rejects at most ``false_rejection_rate`` of the holdout texts and is at least half the mean gap
        to the second-best model, which approximates how text in another language would score.
        """
        labelled = labelled.select(
            F.col("lang").cast("string"), F.make_valid_utf8("text").alias("text")
        )
        languages = sorted(
            row.lang for row in labelled.select("lang").dropna().distinct().collect()
        )
        labelled = labelled.where(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))

        # Models 0 to n - 1 are trained on all texts; models n to 2n - 1 exclude the holdout set.
        n = len(languages)
        is_holdout = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
        language_idx = (
            F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
        )
        model_col = (
            F.when(is_holdout, language_idx).otherwise(language_idx + n).cast("int")
        )
        counts = materialize(
            count_ngrams(labelled.select(model_col.alias("model"), "text"))
        )
        pooled_counts = counts.groupBy((F.col("model") % n).alias("model"), "gram").agg(
            F.sum("count").alias("count")
        )
        all_counts = pooled_counts.union(counts.where(F.col("model") >= n))
        estimates = materialize(fit_kneser_ney(all_counts))
        model_sizes = dict(
            estimates.groupBy("model").agg(F.sum(F.size("grams"))).collect()
        )

        def build_models(
            model_ids: list[int],
        ) -> InMemoryNgramModels | DistributedNgramModels:
            if sum(model_sizes.get(model_id, 0) for model_id in model_ids) > max_grams:
                return DistributedNgramModels(estimates, model_ids)
            return InMemoryNgramModels(
                estimates.where(F.col("model").isin(model_ids)).toArrow(), model_ids
            )

        trained_ids = [i for i in range(n) if i in model_sizes]
        identifier = cls([languages[i] for i in trained_ids], build_models(trained_ids))
        predictions = _predict_languages(
            labelled.where(is_holdout).select("text"),
            build_models([i + n for i in trained_ids]),
        )
        identifier._calibrate(
            predictions.drop("text").where(F.isnotnull("language")),
            false_rejection_rate,
        )
        return identifier

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add the ``lang_pred``, ``score`` (0 to 1), ``cross_entropy`` and ``rejected`` columns.

        Null texts and texts without letters are labelled ``und``, score 0 and are rejected. If no models
        were trained, all other texts are also ``und`` but are not rejected. Ties are broken by ascending
        language name. Predictions depend only on the ``text`` column.
        """
        predictions = _predict_languages(
            documents.select(F.struct("*").alias("row"), "text"), self.models
        )
        language_name, mean_entropy, margin = (
            F.get(F.lit(values).cast(f"array<{dtype}>"), F.col("language"))
            for values, dtype in (
                (self.languages, "string"),
                (self.usual, "double"),
                (self.margins, "double"),
            )
        )
        is_outlier = F.col("cross_entropy") > mean_entropy + margin * F.col("noise")
        return unpack_row(
            predictions,
            lang_pred=F.coalesce(language_name, F.lit(UNDETERMINED)),
            score=F.col("score"),
            cross_entropy=F.col("cross_entropy"),
            rejected=F.coalesce(is_outlier, F.isnull("noise")),
        )

    def drop_rejected(self, documents: DataFrame) -> DataFrame:
        """Drop the rows that ``identify`` rejects and return the rest unchanged."""
        predictions = self.identify(
            documents.select(F.struct("*").alias("document"), "text")
        )
        return predictions.where(~F.col("rejected")).select("document.*")

    def _calibrate(self, predictions: DataFrame, false_rejection_rate: float) -> None:
        """Set each language's mean cross-entropy and rejection margin from the holdout predictions.

        A language predicted for fewer than ``MIN_CALIBRATION_TEXTS`` texts never rejects a text.
        Duplicate texts have identical predictions and are counted once, so that one large group of
        duplicates cannot dominate the thresholds.
        """
        predictions = materialize(predictions.distinct())
        mean_entropies = predictions.groupBy("language").agg(
            F.avg("cross_entropy").alias("usual")
        )
        residual = (F.col("cross_entropy") - F.col("usual")) / F.col("noise")
        residual_quantile = F.percentile_approx(
            residual, 1 - false_rejection_rate, accuracy=100_000
        )
        thresholds = (
            predictions.join(F.broadcast(mean_entropies), "language")
            .groupBy("language", "usual")
            .agg(
                F.greatest(residual_quantile, F.avg("lead") / 2).alias("margin"),
                F.count("*").alias("n_texts"),
            )
            .where(F.col("n_texts") >= MIN_CALIBRATION_TEXTS)
        )
        for row in thresholds.collect():
            self.usual[row.language], self.margins[row.language] = row.usual, row.margin


def _predict_languages(
    texts: DataFrame, models: InMemoryNgramModels | DistributedNgramModels
) -> DataFrame:
    """Add the best model's index, confidence score, cross-entropy and gap to the second-best model.

    ``noise`` is the length-dependent factor that scales the margin. It is null for texts without letters.
    """
    if isinstance(models, DistributedNgramModels):
        return _predict_languages_by_join(texts, models)
    models_broadcast = broadcast_model(texts.sparkSession, models)

    def predict_chunk(chunk: pa.Array) -> pa.Array:
        return _rank_languages(
            *models_broadcast.value.cross_entropies(chunk), _has_letter(chunk)
        )

    return with_fields(texts, map_texts(predict_chunk, _PREDICTION_SCHEMA))


def _predict_languages_by_join(
    texts: DataFrame, models: DistributedNgramModels
) -> DataFrame:
    """Predict without broadcasting the models: score each distinct text once and join back on its digest."""

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def rank_udf(
        entropies: pa.Array, sizes: pa.Array, has_letter: pa.Array
    ) -> pa.Array:
        return _rank_languages(
            entropies.flatten().to_numpy().reshape(len(sizes), -1),
            sizes.to_numpy(),
            has_letter,
        )

    rows = texts.select(
        F.struct("*").alias("row"),
        F.unhex(F.sha2(text_or_empty(), 256)).alias("digest"),
    )
    key = F.struct("digest", map_texts(_has_letter, "boolean").alias("has_letter"))
    distinct_texts = materialize(
        rows.select("digest", "row.text")
        .dropDuplicates(["digest"])
        .withColumn("key", key)
    )
    prediction = rank_udf("entropies", "size", "key.has_letter").alias("fit")
    predictions = materialize(
        models.cross_entropies(distinct_texts).select("key.digest", prediction)
    )
    fields = {
        name: F.col("fit")[name] for name in predictions.schema["fit"].dataType.names
    }
    return unpack_row(lookup_join(rows, predictions, ["digest"], "digest"), **fields)


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\pL")


def _rank_languages(
    entropies: np.ndarray, sizes: np.ndarray, has_letter: pa.Array
) -> pa.Array:
    """Build a prediction struct for each text from its per-model cross-entropies and symbol count."""
    has_no_letter = ~has_letter.to_numpy(zero_copy_only=False)
    n_models = entropies.shape[1]
    is_undetermined = has_no_letter | (n_models == 0)
    entropies = entropies if n_models else np.zeros((len(sizes), 1))
    ranked = np.sort(entropies, axis=1)
    # Characters are strongly correlated, so scale the log-odds by the square root of the text length.
    odds = np.exp2((ranked[:, :1] - ranked) * np.sqrt(sizes)[:, None])
    return struct_array(
        language=pa.array(entropies.argmin(axis=1), pa.int32(), mask=is_undetermined),
        score=np.where(is_undetermined, 0, 1 / odds.sum(axis=1)),
        cross_entropy=pa.array(ranked[:, 0], mask=is_undetermined),
        lead=(
            ranked[:, 1] - ranked[:, 0] if ranked.shape[1] > 1 else ranked[:, 0].copy()
        ),
        noise=pa.array(
            np.sqrt(1 + _NOISY_SYMBOLS / np.maximum(sizes, 1)), mask=has_no_letter
        ),
    )
