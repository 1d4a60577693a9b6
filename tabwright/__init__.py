"""Profile, clean, encode and enrich large tables for modelling, with Spark DataFrames."""

from tabwright.operators.binning import QuantileBins
from tabwright.operators.components import PrincipalComponents
from tabwright.operators.density import local_outlier_factor
from tabwright.operators.labels import LabelEncoder, Vocabulary
from tabwright.operators.missing import ConstantFill, MissingFlags
from tabwright.operators.models import LogisticScore
from tabwright.operators.one_hot import OneHotEncoder
from tabwright.operators.outliers import Fences
from tabwright.operators.quantiles import exact_quantiles
from tabwright.operators.rare_levels import RareMerger
from tabwright.operators.roles import classify_columns
from tabwright.operators.scaling import CentredScaler, MinMaxScaler
from tabwright.operators.steps import ArrayPacker, Preparation, Step
from tabwright.plans.features import PassengerFeatures
from tabwright.sources.csv_files import load_csv
from tabwright.sources.workspace import Workspace

__version__ = "0.2.0"

__all__ = [
    "ArrayPacker",
    "CentredScaler",
    "ConstantFill",
    "Fences",
    "LabelEncoder",
    "LogisticScore",
    "MinMaxScaler",
    "MissingFlags",
    "OneHotEncoder",
    "PassengerFeatures",
    "Preparation",
    "PrincipalComponents",
    "QuantileBins",
    "RareMerger",
    "Step",
    "Vocabulary",
    "Workspace",
    "classify_columns",
    "exact_quantiles",
    "load_csv",
    "local_outlier_factor",
]
