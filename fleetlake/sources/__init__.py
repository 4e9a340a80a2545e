"""Readers and writers: catalogue tables, JSON documents, station logs, listings and copies."""
