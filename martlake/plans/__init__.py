"""End-to-end jobs composed from the operators: the warehouse load and customer segmentation."""
