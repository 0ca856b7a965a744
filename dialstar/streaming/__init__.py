"""Structured Streaming jobs that process files arriving in staging.

Staged rows can arrive weeks late and must not be dropped, so a watermark could never evict state.
These jobs therefore keep their state in tables rather than in the executors' state stores.

Each job processes all available files, stops, and returns its output table. Rerunning it with
the same ``output_dir`` resumes where it left off. To run a job continuously instead, call
``start`` on its :class:`~dialstar.streaming.runner.StreamJob` with a trigger interval.
"""
