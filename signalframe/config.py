"""Shared constants: feature names, class names and label codes."""

from __future__ import annotations

# The nineteen frame statistics, in the order every feature table and every
# scoring request uses.
FEATURES: tuple[str, ...] = (
    "mean", "std", "max", "min", "median", "rms", "kurtosis", "skewness",
    "p25", "p75", "iqr", "energy", "power",
    "spectral_mean", "spectral_std", "spectral_max",
    "temporal_mean", "temporal_std", "temporal_max",
)

N_FEATURES = len(FEATURES)

# The five band and energy features compared by the frequency report.
FREQUENCY_FEATURES: tuple[str, ...] = (
    "spectral_mean", "spectral_std", "spectral_max", "energy", "power",
)

# Fault classes of the frame and feature tables, plus the fallback class.
CLASSES: tuple[str, ...] = ("Ball", "Inner_Race", "Normal", "Outer_Race")
UNKNOWN = "Unknown"
BASELINE_CLASS = "Normal"

# Exact raw label codes and their classes: four codes per class, n = 0..3.
LABEL_CODE_PREFIXES: tuple[tuple[str, str], ...] = (
    ("Normal_", "Normal"),
    ("IR_007_", "Inner_Race"),
    ("Ball_007_", "Ball"),
    ("OR_007_6_", "Outer_Race"),
)
LABEL_CODE_SUFFIXES: tuple[int, ...] = (0, 1, 2, 3)

# Ordered substring rules applied to upper-cased raw label text when the
# exact lookup fails; the first rule whose pattern occurs wins.
LABEL_RULES: tuple[tuple[tuple[str, ...], str], ...] = (
    (("NORMAL",), "Normal"),
    (("IR", "INNER"), "Inner_Race"),
    (("BALL", "B_", "_B_"), "Ball"),
    (("OR", "OUTER"), "Outer_Race"),
)

# Case-sensitive first-match rules that label a signal file from its name.
FILE_NAME_RULES: tuple[tuple[str, str], ...] = (
    ("B0", "ball"),
    ("IR", "inner_race"),
    ("OR", "outer_race"),
)
FILE_NAME_DEFAULT = "normal"
FILE_BASELINE_LABEL = "normal"

# Training order of the four classifiers; earlier models win accuracy ties.
MODEL_ORDER: tuple[str, ...] = (
    "logistic_regression", "random_forest", "gradient_boosting", "svm",
)

SEED = 42
TEST_FRACTION = 0.2


def label_codes() -> dict[str, str]:
    """The sixteen exact raw label codes mapped to their classes."""
    return {
        f"{prefix}{n}": cls
        for prefix, cls in LABEL_CODE_PREFIXES
        for n in LABEL_CODE_SUFFIXES
    }
