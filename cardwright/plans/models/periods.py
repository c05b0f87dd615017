"""Cutoff date for the models' train/test split."""

from datetime import date

TRAIN_TEST_CUTOFF = date(2024, 1, 1)
