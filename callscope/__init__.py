"""callscope: a PySpark library that takes a bank's direct-marketing call records from raw
delivery to an evaluated subscription classifier.

Everything runs as Spark DataFrame jobs: cleaning (mean and mode fills, the 'unknown'
placeholder policy, three-sigma outlier replacement), profiling (frequencies, histograms,
correlations), feature encoding and scaling, repeatable keyed splits, MLlib logistic
regression and linear SVM training, and one-pass quality metrics with an exact,
distributed ROC AUC.
"""

__all__ = ["columns", "session"]
