"""Batch and streaming analytics for road-traffic sensors on Apache Spark.

Each subpackage builds on the ones before it:

- ``functions``: column expressions (times, measures, colour bands, the JSON wire format).
- ``sources``: the input tables, the message topic, the raw zone and published tables.
- ``operators``: DataFrame-to-DataFrame transforms.
- ``models``: models trained on historical data.
- ``jobs`` and ``streaming``: batch and streaming jobs that write their results.
- ``plans``: predefined queries over a directory of input tables.
- ``cli``: the command-line interface.

The optional ``llm`` subpackage prepares text corpora, and none of the others depends on it.
"""

__version__ = "0.1.0"
