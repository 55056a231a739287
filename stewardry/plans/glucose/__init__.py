"""Jobs for the glucose study: sensor readings, patients and their food logs."""
