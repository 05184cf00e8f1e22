"""Inputs and outputs: workbook manifests and files, CSV exports, versioned table commits."""
