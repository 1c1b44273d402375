"""Language identification using a linear softmax classifier over averaged subword embeddings.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). It is
trained on a bounded sample, a fifth of which is held out to calibrate the rejection thresholds.
"""

from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, col, lit, pmod, xxhash64

from playfactor.llm.batches import map_texts, broadcast_cached
from playfactor.llm.columns import with_struct_fields
from playfactor.llm.subwords import NUM_BUCKETS, Subwords
from playfactor.runtime import checkpoint_with_metrics

UNDETERMINED = "und"

_RANDOM_RANGE = 1 << 52
_CALIBRATION_INTERVAL = 5
# If the holdout set would be smaller than this, train on all examples and skip calibration.
_MIN_CALIBRATION_EXAMPLES = 10

# A text's distinct subword buckets, their relative frequencies, and its language index.
_Example = tuple[np.ndarray, np.ndarray, int]


@dataclass(frozen=True)
class LanguageTrainingSettings:
    """Settings for training on at most ``max_examples`` full texts, roughly balanced by language.

    Only per-bucket counts are collected to the driver, not the texts. Rejection is calibrated so
    that accepted predictions reach ``precision`` and a ``foreign_share`` fraction of
    in-distribution texts is flagged as out-of-distribution.
    """

    max_examples: int = 2000
    dimensions: int = 15
    epochs: int = 4
    learning_rate: float = 0.2
    precision: float = 0.99
    foreign_share: float = 0.005
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.max_examples, self.dimensions, self.epochs) < 1:
            raise ValueError("max_examples, dimensions and epochs must be at least 1")


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier with rejection thresholds.

    ``embeddings`` has one row per bucket, and its last column is the bucket's log frequency in the
    training data. The mean of that column over a text is its familiarity, which detects
    out-of-distribution input regardless of the predicted language.
    """

    languages: list[str]
    subwords: Subwords = field(repr=False)
    embeddings: np.ndarray = field(repr=False)
    weights: np.ndarray = field(repr=False)
    temperature: float = 1.0
    least_score: float = 0.5
    least_familiarity: float = -np.inf

    def predict(self, text: bytes) -> tuple[str, float, bool]:
        """Return the most likely language, its calibrated probability, and a rejection flag."""
        total = np.zeros(self.embeddings.shape[1])
        n_subwords = 0
        for buckets in self.subwords.of(text):
            total += np.ones(len(buckets), np.float32) @ self.embeddings.take(
                buckets, axis=0
            )
            n_subwords += len(buckets)
        if not (n_subwords and self.languages):
            return UNDETERMINED, 0.0, True
        mean = total / n_subwords
        probs = _softmax(mean[:-1] @ self.weights / self.temperature)
        rejected = probs.max() < self.least_score or mean[-1] < self.least_familiarity
        return self.languages[probs.argmax()], float(probs.max()), bool(rejected)


def train_language_model(
    labelled_df: DataFrame,
    settings: LanguageTrainingSettings = LanguageTrainingSettings(),
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` columns, skipping rows with no letters or no label.

    Duplicate rows count once, and the model does not depend on row order.
    """
    subwords = Subwords()
    bucket_counts = map_texts(
        lambda texts: [subwords.counts(text) for text in texts.to_pylist()],
        "buckets array<int>, counts array<float>",
    )
    sample = _balanced_sample(labelled_df, settings).select(
        "draw", "lang", bucket_counts.alias("counted")
    )
    sample = sample.select("draw", "lang", "counted.*").toArrow()
    ranks = sample["draw"].to_pylist()
    labels = sample["lang"].to_pylist()
    languages, examples = sorted(set(labels)), []
    for _, label, row in sorted(zip(ranks, labels, range(len(sample)))):
        buckets, counts = (
            sample[name][row].values.to_numpy() for name in ("buckets", "counts")
        )
        if len(buckets):
            examples.append((buckets, counts / counts.sum(), languages.index(label)))
    train, holdout = _split(examples)
    model = LanguageModel(
        languages, subwords, *_fit_sgd(train, len(languages), settings)
    )
    return _calibrate_model(model, holdout, settings) if holdout else model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, and a ``rejected`` flag.

    Each text gets a single prediction and is never truncated. If the text is null or has no
    letters, or the model has no languages, the result is ``und`` with score 0, rejected. Ties go to
    the first language in sort order. Rows are scored independently, without a shuffle. Existing
    columns with the same names are replaced, and empty input returns no rows.
    """
    get_model = broadcast_cached(docs.sparkSession, model)
    predictions = map_texts(
        lambda texts: [get_model().predict(text) for text in texts.to_pylist()],
        "lang_pred string, score double, rejected boolean",
    )
    return with_struct_fields(docs, predictions)


def _balanced_sample(
    labelled_df: DataFrame, settings: LanguageTrainingSettings
) -> DataFrame:
    """Sample the distinct rows with the lowest ``draw``, their expected rank within a language."""
    valid_df = (
        labelled_df.select("lang", "text").dropna().where(col("text").rlike(r"\pL"))
    )
    text_hash = pmod(xxhash64(lit(settings.seed), "text"), _RANDOM_RANGE)
    lang_counts = checkpoint_with_metrics(
        valid_df.groupBy("lang").agg(approx_count_distinct(text_hash).alias("n_texts"))
    )
    rank = text_hash / _RANDOM_RANGE * col("n_texts")
    ranked_df = valid_df.join(lang_counts.for_join(), "lang").withColumn("draw", rank)
    sample_df = ranked_df.where(
        col("draw") * lang_counts.n_rows <= settings.max_examples
    ).distinct()
    return sample_df.orderBy("draw", "lang").limit(settings.max_examples)


def _split(examples: list[_Example]) -> tuple[list[_Example], list[_Example]]:
    """Split into training and calibration sets, holding out every fifth example per language."""
    train, holdout, lang_counts = [], [], {}
    for example in examples:
        lang_counts[example[2]] = lang_counts.get(example[2], 0) + 1
        (train if lang_counts[example[2]] % _CALIBRATION_INTERVAL else holdout).append(
            example
        )
    return (
        (train, holdout)
        if len(holdout) >= _MIN_CALIBRATION_EXAMPLES
        else (examples, [])
    )


def _fit_sgd(
    examples: list[_Example], n_languages: int, settings: LanguageTrainingSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Fit embeddings and weights with SGD, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros((NUM_BUCKETS, settings.dimensions), np.float32)
    init_std = settings.dimensions**-0.5
    weights = rng.normal(0, init_std, (settings.dimensions, n_languages)).astype(
        np.float32
    )
    indices = np.concatenate(
        [rng.permutation(len(examples)) for _ in range(settings.epochs)]
    )
    for step, index in enumerate(indices):
        buckets, freqs, label = examples[index]
        lr = settings.learning_rate * (1 - step / len(indices))
        vectors = embeddings[buckets]
        hidden = freqs @ vectors
        error = _softmax(hidden @ weights)
        error[label] -= 1
        # Scale the update so the mean embedding moves equally far for long and short texts.
        embeddings[buckets] = vectors - np.outer(
            freqs / (freqs @ freqs), lr * (weights @ error)
        )
        weights -= lr * np.outer(hidden, error)
    bucket_totals = np.full(NUM_BUCKETS, 1 / NUM_BUCKETS, np.float32)
    for buckets, freqs, _ in examples:
        bucket_totals[buckets] += freqs
    return (
        np.column_stack([embeddings, np.log(bucket_totals / bucket_totals.sum())]),
        weights,
    )


def _calibrate_model(
    model: LanguageModel, examples: list[_Example], settings: LanguageTrainingSettings
) -> LanguageModel:
    """Return the model with temperature and rejection thresholds fitted on held-out examples."""
    means = np.array(
        [freqs @ model.embeddings[buckets] for buckets, freqs, _ in examples], float
    )
    labels = np.array([example[2] for example in examples])
    logits = means[:, :-1] @ model.weights
    # Smooth the targets as in Platt scaling: n examples cap confidence at about n / (n + 1).
    n = len(examples)
    n_languages = len(model.languages)
    targets = (n * np.eye(n_languages)[labels] + 1 / n_languages) / (n + 1)
    temperature = min(
        np.geomspace(1 / 16, 16, 65),
        key=lambda t: -(targets * np.log(_softmax(logits / t) + 1e-300)).sum(),
    )
    scores = _softmax(logits / temperature).max(axis=1)
    order = np.argsort(-scores, kind="stable")
    precisions = np.cumsum(logits.argmax(axis=1)[order] == labels[order]) / np.arange(
        1, n + 1
    )
    n_accepted = np.flatnonzero(precisions >= settings.precision).max(initial=-1) + 1
    rejected_scores = scores[order[n_accepted:]]
    min_score = (
        np.nextafter(rejected_scores[0], 2)
        if len(rejected_scores)
        else model.least_score
    )
    return replace(
        model,
        temperature=float(temperature),
        least_score=float(min_score),
        least_familiarity=float(
            np.quantile(means[:, -1], settings.foreign_share, method="lower")
        ),
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
