"""Models trained on the cleaned data: imputation, customer segmentation and market basket analysis."""
