"""vigil: transaction monitoring on Spark DataFrames.

Detection rules are configuration (templates plus thresholds) compiled to
DataFrame plans; around them sit data-quality gates for staged batches,
versioned daily history, alert diffing and delivery, and reconciliation of
what the case system acknowledged, rejected and confirmed.
"""

__version__ = "0.1.0"
