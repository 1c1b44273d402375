"""Job settings. Each section maps to a table in the TOML configuration file."""

import json
import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, fields, replace
from types import UnionType
from typing import Any, get_origin, get_type_hints


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class Locations:
    """Path overrides. Input tables default to ``<data_dir>/<table>.parquet``.

    ``output`` defaults to a new directory under ``spark.checkpoint.dir``. ``model`` is a directory
    with the three model tables. If ``rating_stats`` is set, training reads the mean rating from it.
    """

    output: str | None = None
    model: str | None = None
    rating_stats: str | None = None
    behavior_log: str | None = None
    behavior_feed: str | None = None
    stored_ratings: str | None = None
    interaction_map: str | None = None
    score_requests: str | None = None


@dataclass(frozen=True)
class JdbcSource:
    """A JDBC source table, read in about ``readers`` range partitions of ``split_columns``.

    ``split_points`` sets the partition boundaries on the first split column; otherwise they are
    estimated. ``properties`` holds connection properties such as ``user`` and ``password``.
    Sessions created by the CLI load the ``driver`` class from ``jar``.
    """

    url: str | None = field(default=None, repr=False)
    driver: str | None = None
    jar: str | None = None
    table: str = "behavior_log"
    readers: int = 8
    split_columns: tuple[str, ...] = ("user_id", "game")
    split_points: tuple[str | int | float, ...] = ()
    fetch_rows: int = 10_000
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        _require(self.readers >= 1, "readers must be at least 1")
        _require(len(self.split_columns) >= 1, "split_columns must name a column")

    def session_conf(self) -> dict[str, str]:
        """Return the config a new session needs to load the JDBC jar on the driver and executors."""
        keys = ("spark.jars", "spark.driver.extraClassPath") if self.jar else ()
        return dict.fromkeys(keys, self.jar)


@dataclass(frozen=True)
class Preparation:
    """Settings for deriving ratings from hours played. ``min_users`` only affects the dense core.

    ``index_type`` must be ``bigint`` if user or game indices would overflow a 32-bit integer.
    """

    max_rating: float = 10.0
    min_games: int = 5
    val_share: float = 0.2
    min_users: int = 5
    index_type: str = "int"
    seed: int = 42

    def __post_init__(self) -> None:
        _require(self.max_rating > 0, "max_rating must be above 0")
        _require(
            min(self.min_games, self.min_users) >= 1,
            "minimum counts must be at least 1",
        )
        _require(0 <= self.val_share <= 1, "val_share must lie between 0 and 1")
        _require(
            self.index_type in ("int", "bigint"), "index_type must be 'int' or 'bigint'"
        )


@dataclass(frozen=True)
class Merging:
    """How new data is taken in. ``strict_labels`` fails on a dataset other than train or val."""

    strict_labels: bool = False
    feed_batches: int = 2

    def __post_init__(self) -> None:
        _require(self.feed_batches >= 1, "feed_batches must be at least 1")


@dataclass(frozen=True)
class Training:
    """Hyperparameters for stochastic gradient descent (SGD).

    ``l2_reg`` and ``bias_reg`` regularize factors and biases. The bias learning rate is ``bias_lr``;
    the factor learning rate decays from ``start_lr`` towards ``end_lr``. Factors are initialized
    with standard deviation ``init_std``. See :mod:`playfactor.operators.visits` for the update
    rule and the role of ``momentum``.

    Epochs in the first ``warmup_share`` of a run cannot be selected as best. ``early_stopping``
    stops after ``patience`` epochs without improvement, and ``keep`` selects the best or last model.

    ``schedule`` sets how an epoch is distributed and ``blocks`` sets its granularity; see
    :mod:`playfactor.operators.sgd`. Only the averaged schedule's result depends on ``blocks`` and
    on ``block_user_ratings``, the threshold above which a user's ratings are split across blocks.
    """

    latent_factors: int = 12
    epochs: int = 5
    early_stopping: bool = True
    patience: int = 50
    l2_reg: float = 0.02
    bias_reg: float = 0.02
    bias_lr: float = 0.005
    start_lr: float = 0.006
    end_lr: float = 0.0001
    decay_rate: float = 0.002
    momentum: float = 0.9
    warmup_share: float = 0.1
    init_std: float = 1.0
    keep: str = "last"
    schedule: str = "shuffled"
    blocks: int | None = None
    block_user_ratings: int = 50_000
    seed: int = 42

    def __post_init__(self) -> None:
        for name in ("latent_factors", "epochs", "patience", "block_user_ratings"):
            _require(getattr(self, name) >= 1, f"{name} must be at least 1")
        _require(self.blocks is None or self.blocks >= 1, "blocks must be at least 1")
        _require(self.keep in ("last", "best"), "keep must be 'last' or 'best'")
        _require(
            self.schedule in ("shuffled", "ordered", "averaged"),
            "schedule must be 'shuffled', 'ordered' or 'averaged'",
        )
        _require(
            self.schedule != "averaged" or bool(self.blocks), "averaging needs blocks"
        )

    def learning_rate(self, epoch: int) -> float:
        """Return the exponentially decayed factor learning rate for a zero-based epoch."""
        return self.end_lr + (self.start_lr - self.end_lr) * math.exp(
            -self.decay_rate * epoch
        )


@dataclass(frozen=True)
class ModelSelection:
    """The hyperparameter grid, plus the fold count and ``init_std`` for cross-validation."""

    latent_factors: tuple[int, ...] = (4, 12)
    l2_reg: tuple[float, ...] = (0.02, 0.2)
    init_std: tuple[float, ...] = (0.1, 1.0)
    folds: int = 5
    fold_init_std: float = 0.1

    def __post_init__(self) -> None:
        _require(
            all((self.latent_factors, self.l2_reg, self.init_std)), "nothing to combine"
        )
        _require(self.folds >= 2, "folds must be at least 2")


@dataclass(frozen=True)
class LeastSquares:
    """Hyperparameters for alternating least squares (ALS) on ratings.

    The factors of a user or game with n ratings are regularized by ``factor_penalty + n *
    penalty_per_rating``. Fitting converges when the relative change in loss per sweep falls below
    ``tolerance``, and fails if that takes more than ``max_sweeps``. If ``tolerance`` is None,
    exactly ``max_sweeps`` sweeps are run.
    """

    latent_factors: int = 12
    factor_penalty: float = 5.0
    penalty_per_rating: float = 0.2
    bias_penalty: float = 3.0
    history_penalty: float = 50.0
    max_sweeps: int = 40
    tolerance: float | None = 0.005
    bias_sweeps: int = 10
    seed: int = 42

    def __post_init__(self) -> None:
        for name in ("latent_factors", "max_sweeps", "bias_sweeps"):
            _require(getattr(self, name) >= 1, f"{name} must be at least 1")
        for name in ("factor_penalty", "bias_penalty", "history_penalty"):
            _require(getattr(self, name) > 0, f"{name} must be above 0")


@dataclass(frozen=True)
class ImplicitRanking:
    """Hyperparameters for implicit-feedback ranking. Played games have weight ``1 + confidence``."""

    latent_factors: int = 12
    confidence: float = 10.0
    penalty_per_rating: float = 2.5
    sweeps: int = 8
    seed: int = 42

    def __post_init__(self) -> None:
        _require(
            min(self.latent_factors, self.sweeps) >= 1, "counts must be at least 1"
        )
        _require(self.penalty_per_rating > 0, "penalty_per_rating must be above 0")


@dataclass(frozen=True)
class Scoring:
    """``names_from_model`` resolves names from a model saved with them instead of the ratings."""

    names_from_model: bool = False


@dataclass(frozen=True)
class Release:
    """``candidates`` lists saved model directories to consider for serving instead of new models."""

    candidates: tuple[str, ...] = ()


@dataclass(frozen=True)
class RecommendationLists:
    """Recommendation list length, audience size per game and minimum player overlap between games.

    Approximate lists assume that the cosine similarity between a user and a pruned game is at most
    ``alignment``.
    """

    length: int = 10
    audience: int = 50
    min_common_players: int = 2
    alignment: float = 0.8

    def __post_init__(self) -> None:
        _require(
            min(self.length, self.audience) >= 1, "list lengths must be at least 1"
        )
        _require(self.min_common_players >= 1, "min_common_players must be at least 1")
        _require(0 < self.alignment <= 1, "alignment must be above 0 and at most 1")


@dataclass(frozen=True)
class Segmentation:
    """Settings for clustering users into preference segments.

    Clustering converges when the fraction of users to reassign is at most ``tolerance``, and fails
    if that takes more than ``max_passes``.
    """

    count: int = 8
    tolerance: float = 0.02
    max_passes: int = 100
    seed: int = 42

    def __post_init__(self) -> None:
        _require(min(self.count, self.max_passes) >= 1, "counts must be at least 1")


@dataclass(frozen=True)
class Streaming:
    """Structured Streaming settings.

    ``interval`` is the trigger interval (e.g. ``"1 minute"``). If unset, a query processes the
    available data and stops. ``forget_after`` is the deduplication state TTL (e.g. ``"30 days"``);
    rows that arrive too late to deduplicate are quarantined with a reason. If unset, duplicates
    are detected however late they arrive, but state grows without bound.
    """

    interval: str | None = None
    batch_bytes: int = 8 << 30
    forget_after: str | None = None


@dataclass(frozen=True)
class Settings:
    """All config sections, with separate ones for early stopping, warm start and online training."""

    locations: Locations = Locations()
    database: JdbcSource = field(default_factory=JdbcSource)
    preparation: Preparation = Preparation()
    merging: Merging = Merging()
    training: Training = Training()
    early_stopping: Training = Training(
        epochs=20, patience=2, init_std=0.1, keep="best"
    )
    warm_start: Training = Training(init_std=0.1, keep="best")
    online: Training = Training(epochs=1, init_std=0.1)
    selection: ModelSelection = ModelSelection()
    least_squares: LeastSquares = LeastSquares()
    implicit: ImplicitRanking = ImplicitRanking()
    scoring: Scoring = Scoring()
    release: Release = Release()
    lists: RecommendationLists = RecommendationLists()
    segments: Segmentation = Segmentation()
    streaming: Streaming = Streaming()

    def changed(self, **overrides: Mapping[str, Any]) -> "Settings":
        """Return a copy with overrides applied, e.g. ``changed(training={"epochs": 10})``."""
        _require_known_settings(self, overrides)
        updated_sections = {}
        for name, values in overrides.items():
            section = getattr(self, name)
            _require_known_settings(section, values)
            coerced_values = {
                key: _typed(section, key, value) for key, value in values.items()
            }
            updated_sections[name] = replace(section, **coerced_values)
        return replace(self, **updated_sections)


def section_to_json(section: Any) -> str:
    """Serialize a config section to JSON for storage alongside the output it produced."""
    return json.dumps(asdict(section))


def _typed(section: Any, name: str, value: Any) -> Any:
    """Coerce a value to the setting's declared type, or raise a ValueError naming the setting."""
    type_hint = get_type_hints(type(section))[name]
    expected_type = (
        type_hint
        if isinstance(type_hint, UnionType)
        else get_origin(type_hint) or type_hint
    )
    if (expected_type, type(value)) in ((float, int), (tuple, list)):
        return expected_type(value)
    _require(
        isinstance(value, expected_type),
        f"{name} cannot be of type {type(value).__name__}",
    )
    return value


def _require_known_settings(section: Any, values: Mapping[str, Any]) -> None:
    valid_names = [setting.name for setting in fields(section)]
    for name in values:
        _require(
            name in valid_names,
            f"unknown setting {name!r}; choose from {', '.join(valid_names)}",
        )


DEFAULTS = Settings()
