"""Jobs that write to the warehouse. Each can be interrupted at any point and safely rerun."""
