"""Score feature subsets by fitting on the training set and evaluating on the test set."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack
from itertools import repeat
from typing import NamedTuple, get_args

from pyspark.sql import Row

from loanloom.learning.classifiers import Learner, NativeLearner, with_hyperparameter
from loanloom.learning.examples import Examples
from loanloom.learning.models import Model
from loanloom.learning.search import DroppedFeatures, Scorer
from loanloom.threads import with_job_properties

METRICS = ("f1", "accuracy")

# Oversubscribe the cores, because a fit leaves the cluster idle between passes over the data.
TASKS_PER_CORE = 3
MAX_CONCURRENT_FITS = 32


def validate_metric(metric: str) -> None:
    """Raise ``ValueError`` if ``metric`` is not a supported search metric."""
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; choose from {METRICS}")


class Candidate(NamedTuple):
    """A classifier, the features to drop, and an optional depth or penalty override."""

    learner: Learner
    dropped: DroppedFeatures = DroppedFeatures()
    setting: float | None = None


class Holdout:
    """A cached train/test split shared across fits. Use it as a context manager.

    Concurrency is sized to keep the cluster busy: many parallel fits on a small table, and
    two on a table with more partitions than cores.
    """

    def __init__(self, train: Examples, test: Examples, seed: int = 0):
        self.train = train
        self.test = test
        self.seed = seed
        self.spark = train.spark
        self.features = train.features
        target_tasks = TASKS_PER_CORE * self.spark.sparkContext.defaultParallelism
        self._room = min(MAX_CONCURRENT_FITS, max(1, target_tasks // train.partitions))
        self._pool = ThreadPoolExecutor(max(2, self._room))
        self._fits: dict[Candidate, Future[dict[Candidate, Row]]] = {}

    def __enter__(self) -> "Holdout":
        self.train.counts.require_both()
        with ExitStack() as stack:
            for resource in (self.train, self.test, self._pool):
                stack.enter_context(resource)
            self._resources = stack.pop_all()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.stop()
        self._resources.close()

    def stop(self) -> None:
        """Cancel pending fits and reject new ones."""
        self._pool.shutdown(wait=False, cancel_futures=True)

    def kept(self, dropped: DroppedFeatures) -> list[str]:
        """Return the features not in ``dropped``, in column order."""
        return [name for name in self.features if name not in dropped]

    def fit(self, candidate: Candidate) -> Model:
        """Fit the candidate's model on the training set."""
        return self.train.fit(*self._job(candidate), self.seed)

    def measure(self, candidates: Sequence[Candidate]) -> Iterator[Row]:
        """Yield test metrics for each candidate, in order. Results are cached to avoid refitting.

        Native learners of the same type share passes over the data. MLlib fits start early only
        if the cluster has spare capacity, so a search that stops early leaves no large fit running.
        """
        candidates = [
            c._replace(learner=self.train.resolve(c.learner)) for c in candidates
        ]
        for cls in get_args(NativeLearner):
            self._start(
                self._fit_together,
                [c for c in candidates if isinstance(c.learner, cls)],
            )
        for i, candidate in enumerate(candidates):
            for upcoming in candidates[i : i + self._room]:
                self._start(self._fit_each, [upcoming])
            yield self._fits[candidate].result()[candidate]

    def scorer(self, learner: Learner, metric: str = "f1") -> Scorer:
        """Build a search scorer that maps sets of dropped features to their scores, in order."""
        validate_metric(metric)

        def score(
            subsets: Sequence[DroppedFeatures], param_values: Sequence[float] = ()
        ) -> Iterator[float]:
            candidates = list(
                map(Candidate, repeat(learner), subsets, param_values or repeat(None))
            )
            return (metrics[metric] for metrics in self.measure(candidates))

        return score

    def _start(self, fit_fn: Callable, candidates: Sequence[Candidate]) -> None:
        if pending := [c for c in dict.fromkeys(candidates) if c not in self._fits]:
            task = with_job_properties(
                self.spark, lambda: dict(zip(pending, fit_fn(pending)))
            )
            self._fits.update(dict.fromkeys(pending, self._pool.submit(task)))

    def _job(self, candidate: Candidate) -> tuple[Learner, list[str]]:
        return with_hyperparameter(candidate.learner, candidate.setting), self.kept(
            candidate.dropped
        )

    def _fit_together(self, candidates: Sequence[Candidate]) -> list[Row]:
        models = self.train.fit_together(list(map(self._job, candidates)), self.seed)
        return self.test.evaluate_together(models)

    def _fit_each(self, candidates: Sequence[Candidate]) -> list[Row]:
        return [self.test.evaluate(self.fit(candidate)) for candidate in candidates]
