"""Readers and writers: master tables, raw dump scans and the lake."""
