"""Shared intermediate relations and the per-folder report entry points."""
