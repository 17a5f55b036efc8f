"""Tests for the jobs' I/O volume, shuffle volume and per-task memory usage."""
