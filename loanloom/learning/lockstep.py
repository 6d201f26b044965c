"""Run several iterative optimisers in lockstep so that they share each pass over the data."""

from collections.abc import Callable, Generator, Sequence


def run_in_lockstep(
    optimisers: Sequence[Generator], evaluate_batch: Callable[[dict], Sequence]
) -> list:
    """Run all optimisers to completion and return their results in input order.

    ``evaluate_batch`` receives the values yielded by the unfinished optimisers, keyed by index,
    and returns one response for each, in the same order.
    """
    requests = {job: next(optimiser) for job, optimiser in enumerate(optimisers)}
    results = {}
    while requests:
        for job, response in zip(list(requests), evaluate_batch(requests)):
            try:
                requests[job] = optimisers[job].send(response)
            except StopIteration as stop:
                results[job] = stop.value
                del requests[job]
    return [results[job] for job in range(len(optimisers))]
