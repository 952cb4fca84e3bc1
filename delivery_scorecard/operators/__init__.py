"""DataFrame operators of the scorecard: filters, fact aggregations, joins and rule binning."""
