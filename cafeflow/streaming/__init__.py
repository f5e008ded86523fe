"""Structured Streaming jobs over till lines and till export files.

Pattern shared by the jobs: the only state Spark keeps is the row_ids seen, so
that copies count once however late they come; the visits keep them with their
results instead, and need no state. Everything else happens per
micro-batch in ``foreachBatch``, which writes the batch's contribution once.
Restarts from the checkpoint neither lose nor repeat lines, and the maintained
result is a cheap read of those contributions.
"""
