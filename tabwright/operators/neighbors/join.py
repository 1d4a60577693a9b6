"""A k-nearest-neighbour join that uses spatial partitioning to avoid a cross join.

1. A bounded sample splits the space into cells of similar size. Each point is assigned to one cell.
2. Each query is shuffled to its most promising (home) cell. The k-th distance there is its radius.
3. Queries whose radius overlaps other cells search the nearest of them, which shrinks the radius.
   This repeats, with more cells per round, until no unsearched cell is within any radius.

To handle skew, a cell with many queries is replicated across tasks that divide those queries, and a
cell with too many points is split into slabs. The cells depend only on the data. Vectors are arrays
of doubles with NaN for missing values. The distance is ``sqrt(width * mean squared difference)``
over the features present in both vectors, which is the Euclidean distance when none is missing.

Points, queries and neighbour lists are shuffled in compressed blocks. A cell is packed only once.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr, lit, pmod, xxhash64

from tabwright.functions.columns import literal_sql, quoted
from tabwright.operators.neighbors import blocks, tasks
from tabwright.operators.neighbors.boxes import Boxes, BoxTree, Layout
from tabwright.operators.neighbors.cell_search import Ranking
from tabwright.operators.neighbors.merge import merged
from tabwright.operators.neighbors.slabs import Slabs
from tabwright.operators.reshape import union_all
from tabwright.session import checkpoint, parallelism

# Maximum points searched per task. Cells target half of this, because their actual sizes vary.
CELL_POINTS = 256_000
# Small tables are still split into up to FEW_CELLS cells, provided each gets MIN_CELL_POINTS.
FEW_CELLS, MIN_CELL_POINTS = 8, 2048
# Limit on cells times features. Caps the collected sample at 256 MB and bounding boxes at 50 MB.
MAX_BOX_SIDES = 1_000_000
SAMPLE_PER_CELL, MIN_SAMPLE = 32, 2048
QUERIES_PER_TASK = 192_000
# Once all cores have enough tasks, a cell replica serves up to this many query batches in turn.
LOADS_PER_COPY = 4
# Maximum extra cells a query searches in the first round, and the multiplier for each later round.
VISIT_GROWTH_FACTOR = 16
FINGERPRINT_COLUMNS = ["hash_a", "hash_b"]

# Maps each cell to the number of queries routed to it.
CellDemand = dict[int, int]


def assemble_vector(columns: Sequence[str]) -> Column:
    """Combine numeric columns into a ``vector`` array, with NaN for missing values."""
    values = (f"coalesce(double({quoted(name)}), double('NaN'))" for name in columns)
    return expr(f"array({', '.join(values)}) AS vector")


def with_fingerprint(df: DataFrame, vector_column: str = "vector") -> DataFrame:
    """Add a 128-bit hash of the vector, a much faster grouping and join key than an array."""
    hash_exprs = (
        f"xxhash64('{name}', {vector_column}) AS {name}" for name in FINGERPRINT_COLUMNS
    )
    return df.selectExpr("*", *hash_exprs)


def limit_duplicate_points(
    points: DataFrame, n: int, vector_column: str = "vector"
) -> DataFrame:
    """Keep the ``n`` lowest ids per distinct vector; later duplicates cannot rank in the top ``n``.

    Adds ``place``, the 1-based row number among the duplicates. Spark also applies the limit before
    the shuffle, so a large group of duplicates is never sent to a single task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*FINGERPRINT_COLUMNS).orderBy("id")
    )
    ranked_df = with_fingerprint(points, vector_column).withColumn("place", row_number)
    return ranked_df.filter(f"place <= {n}").select(*points.columns, "place")


def sample_by_id(rows: DataFrame, total: int, sample_size: int) -> DataFrame:
    """Sample about ``sample_size`` of the ``total`` rows by id hash, regardless of partitioning."""
    return rows.filter(pmod(xxhash64("id"), lit(max(total, sample_size))) < sample_size)


class NeighborIndex:
    """A spatial index that partitions points (a unique integer ``id`` and a ``vector``) into cells.

    ``query_presence`` is the fraction of queries in which each feature is present; cells are split
    on the features that queries have. An ``approximate`` index assigns points to cells as if their
    missing values were mean-imputed. This suits high-dimensional vectors, but may miss neighbours.
    Splits are chosen from ``outline``, which defaults to the points themselves and is read twice.
    """

    def __init__(
        self,
        points: DataFrame,
        query_presence: Sequence[float],
        approximate: bool = False,
        outline: DataFrame | None = None,
    ):
        self.spark = points.sparkSession
        self.width = len(query_presence)
        outline = points if outline is None else outline
        n_points = outline.count()
        n_cells = max(
            math.ceil(2 * n_points / CELL_POINTS),
            min(FEW_CELLS, n_points // MIN_CELL_POINTS),
        )
        n_cells = max(1, min(n_cells, MAX_BOX_SIDES // self.width))
        sample_table = sample_by_id(
            outline, n_points, max(n_cells * SAMPLE_PER_CELL, MIN_SAMPLE)
        ).toArrow()
        sample = blocks.as_matrix(sample_table.sort_by("id")["vector"], self.width)

        layout = _build_layout(sample, np.array(query_presence, float), approximate)
        tree = BoxTree(sample, len(sample) / n_cells * 1.25, layout)
        self.points = blocks.stored(
            points.withColumn("cell", tasks.cell_of(tree)), self.width
        )
        extents = self._extents(layout)
        self.cell_sizes = {cell: size for cell, (size, *_) in extents.items()}
        self.size = sum(self.cell_sizes.values())
        self.boxes = Boxes(tree, extents)
        splits = {
            cell: (
                size,
                int(
                    np.nan_to_num(
                        (high - low) * n_present * layout.split_weight
                    ).argmax()
                ),
            )
            for cell, (size, n_present, low, high) in extents.items()
            if size > CELL_POINTS
        }
        self.slabs = (
            Slabs(self.points, splits, CELL_POINTS, QUERIES_PER_TASK)
            if splits
            else None
        )
        self.packed_cells = self._pack_cells()

    def search(self, queries: DataFrame, ranking: Ranking) -> DataFrame:
        """Find the neighbours of queries with columns ``id``, ``need``, ``slack`` and ``vector``.

        Only points with a value at feature index ``need`` qualify. Bounding boxes farther than the
        k-th distance divided by ``slack`` are pruned, so a slack of 1 prunes no valid candidates.
        The result lists the neighbours' ``ids``, ``distances`` and ``values`` of that feature.
        ``queries`` is read more than once, so it should be a stored table or a checkpoint.
        """
        queries = queries.withColumn("home", tasks.home_of(self.boxes, ranking.k))
        searcher = tasks.cell_searcher(self.boxes.layout, ranking, with_values=True)
        query_counts = dict(queries.groupBy("home").count().collect())
        home_queries = _route_to_home_cell(queries)
        neighbors_df = self._visit(
            home_queries.withColumn("cells", array("home")), query_counts, searcher
        )
        return self._widen(neighbors_df, home_queries, ranking, searcher)

    def search_own(self, ranking: Ranking, slack: float = 1.0) -> DataFrame:
        """Return the ``ids`` and ``distances`` of each indexed point's neighbours, including itself.

        Each point is already in its home cell, so the initial search needs no shuffle.
        """
        query_exprs = (
            "id",
            "0 AS need",
            f"{literal_sql(slack)} AS slack",
            "vector",
            "cell AS home",
        )
        home_queries = _route_to_home_cell(self.points.selectExpr(*query_exprs))
        searcher = tasks.cell_searcher(self.boxes.layout, ranking, with_values=False)
        search_within_cells = tasks.own_searcher(searcher, float(slack))
        neighbors_df = self.packed_cells.mapInArrow(
            search_within_cells, tasks.FOUND_SCHEMA
        )
        neighbors_df = self._widen(neighbors_df, home_queries, ranking, searcher)
        return neighbors_df.select("id", "home", "ids", "distances")

    def _widen(
        self,
        neighbors_df: DataFrame,
        home_queries: DataFrame,
        ranking: Ranking,
        searcher: Callable,
    ) -> DataFrame:
        """Expand the search from the unsplit home cells to every cell within each query's radius."""
        if self.slabs:
            neighbors_df = neighbors_df.unionByName(
                self.slabs.visit_home(home_queries, ranking, searcher)
            )
        radius = tasks.kth_distance(ranking)
        search_radius = ranking.reach(radius) / F.col("slack")
        finished_dfs, cell_offset, cell_limit = [], 0, VISIT_GROWTH_FACTOR
        has_more_cells = len(self.cell_sizes) > 1
        while has_more_cells:
            cells = tasks.further_cells(
                self.boxes, search_radius, cell_offset, cell_limit
            )
            routed_df = checkpoint(neighbors_df.withColumn("cells", cells))
            active_df = routed_df.filter("size(cells) > 0").withColumn("radius", radius)
            visits_df = active_df.withColumn("cell", explode("cells"))
            agg_exprs = "count(*) AS visits", "max(size(cells)) AS most"
            cell_stats = visits_df.groupBy("cell").agg(*map(expr, agg_exprs)).collect()
            if not cell_stats:
                return union_all([*finished_dfs, routed_df.drop("cells")])
            finished_dfs.append(routed_df.filter("size(cells) = 0").drop("cells"))
            candidates_df = self._visit(
                active_df, {row.cell: row.visits for row in cell_stats}, searcher
            )
            if self.slabs:
                candidates_df = candidates_df.unionByName(
                    self.slabs.visit(visits_df, ranking, searcher)
                )
            # Only queries that hit this round's cell limit can have cells left to search.
            vector = expr(f"IF(size(cells) = {cell_limit}, vector, NULL)")
            max_lists = F.size("cells") * (
                self.slabs.most_per_cell if self.slabs else 1
            )
            neighbors_df = merged(
                active_df.withColumn("vector", vector),
                candidates_df,
                ranking,
                max_lists,
            )
            has_more_cells = any(row.most == cell_limit for row in cell_stats)
            cell_offset, cell_limit = (
                cell_offset + cell_limit,
                cell_limit * VISIT_GROWTH_FACTOR,
            )
        return union_all([*finished_dfs, neighbors_df])

    def _visit(
        self, queries: DataFrame, query_counts: CellDemand, searcher: Callable
    ) -> DataFrame:
        """Shuffle queries to their unsplit ``cells`` and search, one work unit per cell replica."""
        queries_per_core = sum(query_counts.values()) // parallelism(self.spark)
        batch_size = min(QUERIES_PER_TASK, max(MIN_CELL_POINTS, 2 * queries_per_core))
        batches_per_replica = min(
            LOADS_PER_COPY, max(1, queries_per_core // (2 * batch_size))
        )
        units, n_tasks = self._units(query_counts, batches_per_replica * batch_size)
        assigned_queries = units.shared_out(
            queries.select(*tasks.QUERY_COLUMNS, "radius", "cells")
        )
        combined_df = units.copied(self.packed_cells).unionByName(
            assigned_queries, allowMissingColumns=True
        )
        search_blocks = tasks.block_searcher(searcher)
        return units.gathered(combined_df, n_tasks).applyInArrow(
            search_blocks, tasks.FOUND_SCHEMA
        )

    def _pack_cells(self) -> DataFrame:
        """Pack the points of the unsplit cells into blocks, with each ``cell``'s blocks adjacent."""
        units, n_tasks = self._units(self.cell_sizes, CELL_POINTS)
        points = units.copied(self.points.select("cell", "id", "vector"))
        grouped_points = units.gathered(points, n_tasks)
        packed_df = grouped_points.applyInArrow(blocks.pack_cells, blocks.BLOCK_SCHEMA)
        return checkpoint(packed_df.toDF("cell", "block"))

    def _units(
        self, row_counts: CellDemand, rows_per_replica: int
    ) -> tuple[blocks.Units, int]:
        """Return the work units (replicas of the unsplit cells) and the target number of tasks."""
        split_cells = self.slabs.cells if self.slabs else ()
        unsplit_counts = {
            cell: count for cell, count in row_counts.items() if cell not in split_cells
        }
        n_tasks = 2 * (sum(row_counts.values()) + self.size) // QUERIES_PER_TASK
        return blocks.Units(unsplit_counts, rows_per_replica), n_tasks

    def _extents(self, layout: Layout) -> dict[int, tuple]:
        """Collect the size and bounding box of each cell."""
        coordinates = [
            f"nanvl(nanvl(vector[{i}], {literal_sql(fill)}) * {literal_sql(scale)}, NULL)"
            for i, (fill, scale) in enumerate(zip(layout.fill, layout.scale))
        ]
        extents = (
            expr(
                f"array({', '.join(f'{agg}({value})' for value in coordinates)}) AS {agg}"
            )
            for agg in ("count", "min", "max")
        )
        table = self.points.groupBy("cell").agg(F.count("*"), *extents).toArrow()
        cells, sizes = (col.to_pylist() for col in table.columns[:2])
        matrices = (blocks.as_matrix(col, self.width) for col in table.columns[2:])
        return dict(zip(cells, zip(sizes, *matrices)))


def _route_to_home_cell(queries: DataFrame) -> DataFrame:
    return queries.withColumns({"cell": F.col("home"), "radius": lit(math.inf)})


def _build_layout(
    sample: np.ndarray, query_presence: np.ndarray, approximate: bool
) -> Layout:
    ones = np.ones_like(query_presence)
    if not approximate:
        return Layout(ones * np.nan, ones, query_presence)
    n_present = np.count_nonzero(~np.isnan(sample), axis=0)
    means = np.nansum(sample, axis=0) / np.maximum(n_present, 1)
    # Downweight features missing from many query-point pairs, as they say little about proximity.
    scale = (query_presence * n_present) ** 2
    return Layout(means, scale / (scale.max() or 1), ones)
