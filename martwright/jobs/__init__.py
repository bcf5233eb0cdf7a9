"""Batch jobs that write to a warehouse. Each depends only on persisted state, so it is safe to restart."""
