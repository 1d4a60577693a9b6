"""Small, immutable, serialisable fitted transformers for batch and streaming DataFrames."""

import dataclasses
import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tabwright.functions.columns import typed_array, quoted
from tabwright.sources.tables import create_small_df
from tabwright.sources.workspace import Workspace


class Step(ABC):
    """Base class for dataclasses whose JSON-serialisable fitted state defines a projection."""

    @abstractmethod
    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the step without triggering a Spark job or fitting on ``df``."""


@dataclasses.dataclass(frozen=True)
class ArrayPacker(Step):
    """Replaces ``columns`` with ``output``, an array of their values in the given order."""

    columns: list[str]
    output: str
    element_type: str

    def transform(self, df: DataFrame) -> DataFrame:
        array_col = typed_array(map(quoted, self.columns), self.element_type)
        return df.withColumn(self.output, array_col).drop(
            *set(self.columns) - {self.output}
        )


@dataclasses.dataclass(frozen=True)
class Preparation:
    """A pipeline of fitted steps."""

    steps: Sequence[Step]

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply all steps in order."""
        for step in self.steps:
            df = step.transform(df)
        return df

    def save(self, workspace: Workspace, table_name: str) -> None:
        """Write the pipeline to a table with one row per step."""
        rows = [
            (position, type(step).__name__, json.dumps(dataclasses.asdict(step)))
            for position, step in enumerate(self.steps)
        ]
        schema = "position int, step string, state string"
        workspace.write(table_name, create_small_df(workspace.spark, rows, schema))

    @classmethod
    def load(cls, workspace: Workspace, table_name: str) -> "Preparation":
        """Load a saved pipeline; the training data is not required."""
        step_classes = {
            step_cls.__name__: step_cls for step_cls in Step.__subclasses__()
        }
        rows = sorted(workspace.read(table_name).collect())
        return cls([step_classes[row.step](**json.loads(row.state)) for row in rows])

    @classmethod
    def fitted_once(
        cls, workspace: Workspace, table_name: str, fit_fn: Callable[[], Sequence[Step]]
    ) -> "Preparation":
        """Load the pipeline, first fitting and saving it if it is not yet in the workspace."""
        if not workspace.has(table_name):
            cls(fit_fn()).save(workspace, table_name)
        return cls.load(workspace, table_name)
