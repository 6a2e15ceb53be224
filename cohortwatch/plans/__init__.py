"""Pipelines that span multiple inputs and stages, from raw tables to written output."""
