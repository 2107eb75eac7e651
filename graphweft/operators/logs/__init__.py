"""Record reassembly and reporting for multi-line server logs."""
