"""Tests for the training corpus preparation operators. All texts, URLs and chat turns in them are synthetic."""
