"""Writers: text layouts of the results and the files they go to."""
