"""Traffic and on-time performance by period, carrier and airport."""
