"""Summaries of slippage scores by venue, account, instrument, size and time.

The ``trades`` argument is the output of :func:`fillgauge.plans.scoring.score_trades`, so all
scorecards can share a single scoring pass.
"""
