"""The monthly batch pipeline: its four steps, their orchestration, and the run log used to resume it."""
