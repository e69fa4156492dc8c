"""Spark jobs that prepare, validate and reconcile groundwater data for the national registry."""

from phreatic.session import build_session
from phreatic.workspace import Workspace

__all__ = ["Workspace", "build_session"]
