"""tierframe: Spark jobs over corpora of time-aligned speech transcripts.

A corpus is a set of recordings.  Each recording has hand-corrected annotation
tiers, speech-recognition segments with words, forced-aligner words, diarizer
turns and video-coding sheets.  Every job in this package is a plain
``DataFrame -> DataFrame`` plan keyed by ``recording_id`` (or ``project_id`` for
coding sheets) so that a whole corpus is processed at once.

Layout:

* ``functions``  column expressions (time conversion, text normalisation, paths)
* ``operators``  DataFrame operators (alignment, overlaps, tiers, coding, ...)
* ``sources``    readers that parse delivered files into canonical tables
* ``sinks``      renderers and the executor-side named-file writer
* ``plans``      whole jobs taking ``(spark, data_dir)``
* ``streaming``  Structured Streaming jobs and the keyed upsert
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
