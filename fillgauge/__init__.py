"""Trade execution-quality analytics on Apache Spark."""

from fillgauge.plans.export import export_report
from fillgauge.plans.report import execution_quality_report
from fillgauge.session import build_session
from fillgauge.sources.tables import Tables

__all__ = ["Tables", "build_session", "execution_quality_report", "export_report"]
