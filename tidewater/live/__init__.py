"""Live forms of the jobs, for Structured Streaming sources.

Each function takes a live DataFrame (for example from
``tidewater.sources.lines.line_feed``) and returns a live DataFrame;
``run`` starts it against a sink with a checkpoint, so a stopped query
resumes where it left off.
"""
