"""Individual steps of the refresh pipeline, each runnable on an input folder.

Use them to debug a report metric by inspecting each intermediate result between the raw tables
and that metric. They call the same functions as the jobs.
"""
