"""Jobs that read a dataset folder and run one report each."""
