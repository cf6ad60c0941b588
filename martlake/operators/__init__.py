"""DataFrame -> DataFrame operators.

fact: order lines kept by a load; joins: size-checked dimension joins; keys: global
numbering and exact quantiles; views, explore, customers: reports; quality: checks;
warehouse: dimension and fact rows; rfm, segments: scoring and clustering; predict:
churn and lifetime-value models; baskets: association rules; generate: invented files.
"""
