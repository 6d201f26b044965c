"""Classifiers available to a feature search: five built-ins, plus user-configured learners."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import replace

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import Classifier

from loanloom.learning.boosting import BoostingSettings
from loanloom.learning.forests import ForestSettings
from loanloom.learning.linear import HINGE, LOGISTIC, LinearSettings
from loanloom.learning.networks import NetworkSettings
from loanloom.learning.vectors import FEATURES_COL

# Native learners share their passes over the data across all candidates in a search.
NativeLearner = LinearSettings | ForestSettings | BoostingSettings | NetworkSettings
# A name in ``CLASSIFIERS``, a native learner, an MLlib classifier, a pipeline that reads the
# ``features`` column and ends in a classifier, or a factory that builds either of the last two
# from the number of features.
Learner = str | NativeLearner | Estimator | Callable[[int], Estimator]

# All use MLlib's default hyperparameters.
BUILTIN_LEARNERS: dict[str, Learner] = {
    "logistic": LinearSettings(LOGISTIC),
    "decision_tree": ForestSettings(trees=1),
    "random_forest": ForestSettings(),
    "gradient_boost": BoostingSettings(),
    "linear_svc": LinearSettings(HINGE),
}
CLASSIFIERS = tuple(BUILTIN_LEARNERS)

# Candidate values for hyperparameter tuning.
DEPTH_GRID = (3, 4, 5, 6, 7, 8)
PENALTY_GRID = (0, 0.0001, 0.001, 0.01, 0.1, 1)


def make_perceptron(*hidden_layers: int) -> Learner:
    """Configure a multilayer perceptron with sigmoid hidden layers of the given sizes.

    Input features are standardised.
    """
    return NetworkSettings(hidden_layers)


def resolve(learner: Learner) -> Learner:
    """Look up a built-in classifier by name, or return any other learner unchanged."""
    if isinstance(learner, str) and learner in BUILTIN_LEARNERS:
        return BUILTIN_LEARNERS[learner]
    if isinstance(learner, NativeLearner | Estimator) or callable(learner):
        return learner
    raise ValueError(
        f"unknown classifier {learner!r}; choose from {CLASSIFIERS} or configure one"
    )


def resolve_classifiers(
    classifiers: Iterable[str] | Mapping[str, Learner],
) -> dict[str, Learner]:
    """Resolve built-in names or a name-to-learner mapping into learners keyed by name."""
    learners_by_name = (
        classifiers if isinstance(classifiers, Mapping) else {n: n for n in classifiers}
    )
    if unnamed := [name for name in learners_by_name if not isinstance(name, str)]:
        raise ValueError(
            f"unknown classifiers {unnamed}; map a name to each configured one"
        )
    return {name: resolve(learner) for name, learner in learners_by_name.items()}


def with_default_seed(learner: NativeLearner, seed: int) -> NativeLearner:
    """Return the learner with ``seed`` applied if it is stochastic and not already seeded."""
    needs_seed = (
        isinstance(learner, ForestSettings | NetworkSettings) and learner.seed is None
    )
    return replace(learner, seed=seed) if needs_seed else learner


def build_stages(learner: Learner, num_features: int, seed: int = 0) -> list[Estimator]:
    """Copy an MLlib learner's stages. The last is the classifier, which gets ``seed`` if unset."""
    *feature_stages, classifier = _copy_stages(learner, num_features)
    if not isinstance(classifier, Classifier):
        raise ValueError(f"unknown classifier {classifier!r}")
    if classifier.hasParam("seed") and not classifier.isSet("seed"):
        classifier.setSeed(seed)
    if not feature_stages:
        classifier.setFeaturesCol(FEATURES_COL)
    return [*feature_stages, classifier.setLabelCol("label")]


def describe_learner(learner: Learner, num_features: int, seed: int = 0) -> str:
    """Return a description of all the learner's parameters that is stable across processes."""
    if isinstance(learner, NativeLearner):
        return repr(with_default_seed(learner, seed))
    descriptions = []
    for stage in build_stages(learner, num_features, seed):
        params = sorted(
            (param.name, value) for param, value in stage.extractParamMap().items()
        )
        descriptions.append(f"{type(stage).__name__}{params}".replace(stage.uid, ""))
    return " ".join(descriptions)


def get_tuning_grid(learner: Learner, num_features: int) -> tuple[float, ...]:
    """Return the depth or penalty values to try, starting with the learner's current value."""
    if isinstance(learner, LinearSettings):
        values = (learner.penalty, *PENALTY_GRID)
    elif isinstance(learner, ForestSettings | BoostingSettings):
        values = (learner.depth, *DEPTH_GRID)
    elif isinstance(learner, NetworkSettings):
        raise _not_tunable_error(learner)
    else:
        classifier = build_stages(learner, num_features)[-1]
        param_name = _get_tunable_parameter(classifier)
        values = (
            classifier.getOrDefault(param_name),
            *(DEPTH_GRID if param_name == "maxDepth" else PENALTY_GRID),
        )
    return tuple(dict.fromkeys(map(float, values)))


def with_hyperparameter(learner: Learner, value: float | None) -> Learner:
    """Return the learner with its depth or penalty set to ``value``, or unchanged for None."""
    if value is None:
        return learner
    if isinstance(learner, LinearSettings):
        return replace(learner, penalty=value)
    if isinstance(learner, ForestSettings | BoostingSettings):
        return replace(learner, depth=int(value))
    if isinstance(learner, NetworkSettings):
        raise _not_tunable_error(learner)

    def build_pipeline(num_features: int) -> Pipeline:
        *feature_stages, classifier = _copy_stages(learner, num_features)
        classifier.set(classifier.getParam(_get_tunable_parameter(classifier)), value)
        return Pipeline(stages=[*feature_stages, classifier])

    return build_pipeline


def _copy_stages(learner: Learner, num_features: int) -> list[Estimator]:
    estimator = learner if isinstance(learner, Estimator) else learner(num_features)
    stages = estimator.getStages() if isinstance(estimator, Pipeline) else [estimator]
    return [stage.copy() for stage in stages]


def _get_tunable_parameter(classifier: Classifier) -> str:
    for param_name in ("maxDepth", "regParam"):
        if classifier.hasParam(param_name):
            return param_name
    raise _not_tunable_error(classifier)


def _not_tunable_error(classifier: Classifier | NetworkSettings) -> ValueError:
    return ValueError(
        f"{type(classifier).__name__} has neither a depth nor a penalty to tune"
    )
