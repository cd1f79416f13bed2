"""Convert a fleet-wide table of SNMP readings to labelled samples using a metric catalogue."""
