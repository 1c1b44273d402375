"""Allow or block URLs using explicit rules, falling back to a trained classifier.

The classifier is a logistic regression on hashed character n-grams of the host and path. Training
and inference use only DataFrame operations.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    get,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    transform,
    when,
    xxhash64,
)

from playfactor.llm.columns import ascii_lower, null_to_empty, temp_column_name
from playfactor.llm.logistic import LinearModel, fit_logistic
from playfactor.runtime import count_partitions_needed, checkpoint_with_metrics

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_NGRAM_SIZES = (3, 4, 5)
_EXAMPLES_PER_TASK = 10_000


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for paths starting with ``path`` on a host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW!r} or {BLOCK!r}")

    @property
    def name(self) -> str:
        """The concatenated host and path."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return a boolean column indicating whether the rule matches the host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlTrainingSettings:
    """Classifier training settings. Up to ``max_examples`` labelled URLs are sampled by hash."""

    max_examples: int = 100_000
    n_features: int = 1 << 14
    penalty: float = 0.05
    tolerance: float = 0.002


def train_url_model(
    labelled_urls: DataFrame, settings: UrlTrainingSettings = UrlTrainingSettings()
) -> LinearModel:
    """Train the classifier on the ``url`` column and the boolean ``blocked`` label.

    Rows with a null in either column are dropped. The rest are deduplicated by host, path and label.
    """
    valid_urls = labelled_urls.select("url", col("blocked").alias("label")).dropna()
    distinct_urls = (
        valid_urls.withColumns(_parse_url(col("url"))).drop("url").distinct()
    )
    sample = distinct_urls.orderBy(xxhash64(*distinct_urls.columns)).limit(
        settings.max_examples
    )
    examples = checkpoint_with_metrics(
        sample.select(
            "label", _hashed_ngram_features(settings.n_features).alias("features")
        )
    )
    n_partitions = count_partitions_needed(examples.n_rows, _EXAMPLES_PER_TASK)
    training_data = (
        examples.rows.coalesce(1)
        if n_partitions == 1
        else examples.rows.repartition(n_partitions)
    )
    return fit_logistic(
        training_data, settings.n_features, settings.penalty, settings.tolerance
    )


def classify_urls(
    pages: DataFrame,
    model: LinearModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, the model ``score``, the matched ``rule`` and the ``verdict``.

    The longest matching rule applies, and block rules take precedence on ties. If no rule matches,
    URLs scoring above the threshold are blocked. A URL that is null or lacks ``://`` gets an empty
    host and path and is scored using only the bias. Rows are classified independently, without a
    shuffle. Existing columns with the same names are overwritten. URLs are never truncated, and
    empty input returns an empty DataFrame.
    """
    host = col("host")
    path = col("path")
    match_col = temp_column_name(pages)
    rule_matches = (
        when(rule.fits(host, path), array(lit(rule.name), lit(rule.verdict)))
        for rule in sorted(
            rules, key=lambda rule: (len(rule.name), rule.verdict), reverse=True
        )
    )
    score = model.probability(_hashed_ngram_features(len(model.weights)))
    prediction = when(col("score") > threshold, BLOCK).otherwise(ALLOW)
    return (
        pages.withColumns(_parse_url(col("url")))
        .withColumns(
            {
                "score": score,
                match_col: coalesce(*rule_matches, array().cast("array<string>")),
            }
        )
        .withColumns(
            {
                "rule": get(match_col, 0),
                "verdict": coalesce(get(match_col, 1), prediction),
            }
        )
        .drop(match_col)
    )


def _parse_url(url: Column) -> dict[str, Column]:
    host, path = (
        regexp_extract(null_to_empty(url), _HOST_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return {"host": ascii_lower(host), "path": path}


def _hashed_ngram_features(n_features: int) -> Column:
    """Return the distinct hashed n-grams of the host and path, which share one feature space."""
    host_path = concat(lit("^"), "host", ascii_lower(col("path")), lit("$"))
    ngrams = (
        regexp_extract_all(host_path, lit(f"(?s)(?=(.{{{n}}}))"), 1)
        for n in _NGRAM_SIZES
    )
    feature_ids = transform(
        concat(*ngrams), lambda ngram: pmod(F.hash(ngram), n_features)
    )
    return array_distinct(feature_ids)
