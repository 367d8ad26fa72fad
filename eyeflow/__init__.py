"""eyeflow: Spark-native analytics for repeated-measures gaze and pupil recordings.

The package turns raw eye-tracking exports (a long 60 Hz tracker log and a wide,
hand-coded video log) into one participant x trial x time panel, cleans it,
aggregates it to looking proportions and pupil windows, and runs the study's
statistics (t-tests, ANOVA, regression, ICC reliability and mixed-effects growth
curves).  Every step is a lazy DataFrame transformation; only iterative model
fits trigger Spark jobs of their own.

Sub-packages:

* ``sources``   - declared schemas, readers and writers.
* ``functions`` - column-level helpers (string keys, proportion transforms,
  distribution functions evaluated on the JVM).
* ``operators`` - DataFrame -> DataFrame building blocks (run numbering,
  regions of interest, rosters, ingestion, gaze, pupil signal, statistics,
  mixed models, reports).
* ``plans``     - the study's analyses as named jobs over a data folder.
* ``streaming`` - incremental ingestion of tracker exports with Structured
  Streaming.
"""

__version__ = "0.1.0"
