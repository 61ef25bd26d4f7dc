"""Batch and streaming machine-learning features from user-activity events, built on Apache Spark."""

from featuretide.config import FeatureConfig, Windows
from featuretide.session import build_session

__all__ = ["FeatureConfig", "Windows", "build_session"]
