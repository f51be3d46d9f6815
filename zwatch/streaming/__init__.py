"""The same rules on Structured Streaming sources.

Alert streams are stateless: each row is conformed, scored against a
baseline saved from batch (read once, when the query starts) and kept or
dropped, so the result does not depend on how rows are split into
micro-batches. Window counts and de-duplication keep bounded state behind an
event-time watermark. Progress and state live in a checkpoint folder, and
the file sink commits each batch once, so a stopped query resumes without
losing or repeating rows.
"""
