"""Rerunnable multi-step jobs that read an input and write to an output location."""
