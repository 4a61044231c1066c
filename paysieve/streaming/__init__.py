"""Structured Streaming jobs that read from a landing directory.

Each job checkpoints to its output directory, so restarting it with the same directories resumes
where it stopped. By default a job processes the available files and returns; with
``follow=True`` it keeps polling for new files.
"""
