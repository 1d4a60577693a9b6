"""Compute per-source word quotas for a data mix and allocate them with minimal repetition.

A pattern is a set of sources. It represents all documents that belong to exactly those sources.
"""

from collections import Counter, defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
SourcePattern = tuple[Source, ...]

# Number of times a pattern's marginal cost per word increases during each pass over it.
COST_STEPS_PER_PASS = 16


def compute_capped_targets(
    limits: Mapping[Source, int], weights: Mapping[Source, float], total: float
) -> dict[Source, float]:
    """Split ``total`` by weight, capping each source at its limit and redistributing the excess."""
    exact_weights = {source: Fraction(weights.get(source, 0)) for source in limits}
    if any(weight < 0 for weight in exact_weights.values()):
        raise ValueError("Weights cannot be negative")
    targets = dict.fromkeys(limits, 0.0)
    words_left = Fraction(total)
    weight_left = sum(exact_weights.values())
    for source in sorted(
        filter(exact_weights.get, limits), key=lambda s: limits[s] / exact_weights[s]
    ):
        target = min(limits[source], words_left * exact_weights[source] / weight_left)
        targets[source] = float(target)
        words_left = words_left - target
        weight_left = weight_left - exact_weights[source]
    return targets


def min_cost_max_flow(
    pattern_sizes: Mapping[SourcePattern, int],
    quotas: Mapping[Source, int],
    max_passes: int,
) -> dict[SourcePattern, Counter]:
    """Return the number of words each pattern allocates to each source, using min-cost max-flow.

    Words flow from patterns to their sources, up to the quotas. The cost per word increases with
    the pattern's usage, so the repetition cost is convex and repetition is spread as evenly as
    overlaps allow. Uses successive shortest paths: only the first edge of a path has a cost, so
    the shortest path starts at the cheapest step of any pattern that can reach an unfilled quota.
    """
    flows = {pattern: Counter() for pattern in pattern_sizes}
    remaining_quotas = Counter(quotas)
    patterns_by_source = defaultdict(list)
    for pattern in pattern_sizes:
        for source in pattern:
            patterns_by_source[source].append(pattern)

    def find_augmenting_path(
        start: SourcePattern,
    ) -> list[tuple[SourcePattern, Source]]:
        """Find a path to an unfilled quota using breadth-first search.

        Each pattern after the first reroutes flow away from the source of the preceding edge.
        """
        queue = deque([(start, source)] for source in start)
        visited = set(start)
        while queue:
            path = queue.popleft()
            last_source = path[-1][1]
            if remaining_quotas[last_source]:
                return path
            for pattern in (
                p for p in patterns_by_source[last_source] if flows[p][last_source]
            ):
                queue.extend(
                    [*path, (pattern, other)]
                    for other in pattern
                    if other not in visited
                )
                visited.update(pattern)
        return []

    def push_flow(start: SourcePattern, n_words: int) -> bool:
        while n_words and (path := find_augmenting_path(start)):
            reverse_edges = [
                (pattern, source) for (_, source), (pattern, _) in zip(path, path[1:])
            ]
            amount = min(
                n_words,
                remaining_quotas[path[-1][1]],
                *(flows[p][s] for p, s in reverse_edges),
            )
            for edges, delta in ((path, amount), (reverse_edges, -amount)):
                for pattern, source in edges:
                    flows[pattern][source] += delta
            remaining_quotas[path[-1][1]] -= amount
            n_words -= amount
        return not n_words

    def step_capacity(pattern: SourcePattern, step: int) -> int:
        size = pattern_sizes[pattern]
        return (
            size * (step + 1) // COST_STEPS_PER_PASS
            - size * step // COST_STEPS_PER_PASS
        )

    active = list(pattern_sizes)
    for step in range(max_passes * COST_STEPS_PER_PASS):
        active = [
            pattern
            for pattern in active
            if push_flow(pattern, step_capacity(pattern, step))
        ]
    return {pattern: +flow for pattern, flow in flows.items()}
